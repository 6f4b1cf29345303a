-- Last ten runs by start time.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY started_at DESC, id ASC) AS INTEGER) AS rank, * FROM sync_log
) WHERE rank <= 10
