-- Usable links of the decoded entries with their kind.
SELECT batch_id, position, CAST(i - 1 AS INTEGER) AS ordinal, l._href AS url,
    CASE WHEN contains(coalesce(l._type, ''), 'pdf') OR ends_with(l._href, '.pdf') THEN 'pdf'
         WHEN l._rel = 'alternate' THEN 'abstract'
         WHEN contains(l._href, 'github.com') OR contains(l._href, 'gitlab.com') THEN 'code'
         ELSE 'other' END AS type,
    coalesce(l._title, '') AS title
FROM (SELECT batch_id, position, unnest(link) AS l, generate_subscripts(link, 1) AS i FROM raw_entries WHERE link IS NOT NULL)
WHERE l._href IS NOT NULL AND l._href <> ''
