-- Removal requests naming no stored paper.
SELECT paper_id, count(*) AS requests, min(requested_at) AS first_requested_at
FROM removal_requests
WHERE paper_id IS NOT NULL AND paper_id NOT IN (SELECT id FROM papers)
GROUP BY paper_id
