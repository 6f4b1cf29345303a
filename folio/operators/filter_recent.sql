-- Papers updated within 365 days before 2024-07-01.
SELECT id, updated_at FROM papers WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 365 DAY
