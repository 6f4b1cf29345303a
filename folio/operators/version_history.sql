-- Papers stored in more than one version: their ids by version (then id) and the span of update times.
WITH v AS (
    SELECT
        regexp_replace(id, 'v[0-9]+$', '') AS base_id,
        id,
        coalesce(TRY_CAST(regexp_replace(regexp_extract(id, '(?s)^.*v(.*[1-9].*)$', 1), '[^0-9]', '', 'g') AS BIGINT), 1) AS version,
        updated_at
    FROM papers
)
SELECT base_id, list(id ORDER BY version, id) AS ids,
    min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM v GROUP BY base_id HAVING count(*) > 1
