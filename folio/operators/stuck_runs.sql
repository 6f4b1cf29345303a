-- Runs still running two minutes after they started.
SELECT id, query, started_at,
    CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(started_at)) / 60000000.0) AS BIGINT) AS running_minutes
FROM sync_log WHERE status = 'running' AND started_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 2 MINUTE
