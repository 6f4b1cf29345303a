-- Most recently completed run.
SELECT * FROM sync_log WHERE status = 'completed' ORDER BY completed_at DESC, id ASC LIMIT 1
