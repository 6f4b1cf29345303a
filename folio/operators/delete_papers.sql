-- Papers left after removal requests.
SELECT * FROM papers WHERE id NOT IN (SELECT paper_id FROM removal_requests WHERE paper_id IS NOT NULL)
