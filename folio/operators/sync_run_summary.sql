-- Runs per query by status.
SELECT query, count(*) AS runs,
    count(*) FILTER (WHERE status = 'completed') AS completed,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'running') AS running,
    CAST(coalesce(sum(papers_fetched) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS papers_fetched,
    CAST(coalesce(sum(papers_new) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS papers_new,
    CAST(coalesce(sum(papers_updated) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS papers_updated,
    max(started_at) AS last_started_at
FROM sync_log GROUP BY query
