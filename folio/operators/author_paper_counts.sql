-- Papers per author name.
SELECT author, count(*) AS papers, max(updated_at) AS latest_updated_at
FROM (SELECT unnest(list_distinct(authors)) AS author, updated_at FROM papers)
GROUP BY author
