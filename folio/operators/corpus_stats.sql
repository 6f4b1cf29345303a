-- Size and latest update of the paper table.
SELECT count(*) AS total_papers, max(updated_at) AS last_sync FROM papers
