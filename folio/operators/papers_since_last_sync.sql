-- Papers inserted after the latest completed run started.
WITH ref AS (SELECT started_at FROM sync_log WHERE status = 'completed' ORDER BY completed_at DESC, id ASC LIMIT 1)
SELECT id, title, created_at, updated_at FROM papers, ref WHERE papers.created_at > ref.started_at
