-- The sync log after applying run events in time order (a sequential fold per run).
WITH RECURSIVE
ev AS (
    SELECT DISTINCT * FROM sync_events
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS k FROM ev
),
runs AS (SELECT DISTINCT run_id FROM ev),
init AS (
    SELECT r.run_id, 0 AS k, s.id IS NOT NULL AS present, s.query, s.papers_fetched, s.papers_new, s.papers_updated,
        s.started_at, s.completed_at, s.status
    FROM runs r LEFT JOIN sync_log s ON s.id = r.run_id
),
fold AS (
    SELECT * FROM init
    UNION ALL
    SELECT f.run_id, f.k + 1 AS k,
        f.present OR o.kind = 'start' AS present,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN coalesce(o.query, '') ELSE f.query END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN 0
             WHEN f.present AND o.kind = 'complete' THEN coalesce(o.papers_fetched, 0) ELSE f.papers_fetched END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN 0
             WHEN f.present AND o.kind = 'complete' THEN coalesce(o.papers_new, 0) ELSE f.papers_new END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN 0
             WHEN f.present AND o.kind = 'complete' THEN coalesce(o.papers_updated, 0) ELSE f.papers_updated END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN o.event_time ELSE f.started_at END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN NULL
             WHEN f.present AND o.kind IN ('complete', 'fail') THEN o.event_time ELSE f.completed_at END,
        CASE WHEN NOT f.present AND o.kind = 'start' THEN 'running'
             WHEN f.present AND o.kind = 'complete' THEN 'completed'
             WHEN f.present AND o.kind = 'fail' THEN 'failed' ELSE f.status END
    FROM fold f JOIN ordered o ON o.run_id = f.run_id AND o.k = f.k + 1
),
last AS (
    SELECT * FROM fold WHERE present QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY k DESC) = 1
)
SELECT run_id AS id, query, papers_fetched, papers_new, papers_updated, started_at, completed_at, status FROM last
UNION ALL
SELECT * FROM sync_log WHERE id NOT IN (SELECT run_id FROM runs)
