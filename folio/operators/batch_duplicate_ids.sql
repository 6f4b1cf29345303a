-- Ids delivered more than once in a batch.
WITH norm AS (
    SELECT
        batch_id,
        position,
        CASE WHEN len(string_split(id, '/abs/')) = 2 THEN string_split(id, '/abs/')[2] ELSE id END AS id,
        regexp_replace(replace(regexp_replace(coalesce(title, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), chr(10), ' '), ' {2,}', ' ', 'g') AS title,
        regexp_replace(replace(regexp_replace(coalesce(summary, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), chr(10), ' '), ' {2,}', ' ', 'g') AS abstract,
        list_filter(list_transform(coalesce(author, []), lambda a: regexp_replace(a.name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: s IS NOT NULL AND s <> '') AS authors,
        list_filter(list_transform(coalesce(category, []), lambda c: regexp_replace(c._term, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda s: s IS NOT NULL AND s <> '') AS categories,
        updated AS updated_at,
        regexp_replace(replace(regexp_replace(coalesce(comment, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), chr(10), ' '), ' {2,}', ' ', 'g') AS comments,
        coalesce(regexp_replace(doi, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS doi,
        coalesce(regexp_replace(journal_ref, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS journal_ref,
        list_transform(
            list_filter(coalesce(link, []), lambda l: l._href IS NOT NULL AND l._href <> ''),
            lambda l: {'url': l._href,
                  'type': CASE
                      WHEN contains(coalesce(l._type, ''), 'pdf') OR ends_with(l._href, '.pdf') THEN 'pdf'
                      WHEN l._rel = 'alternate' THEN 'abstract'
                      WHEN contains(l._href, 'github.com') OR contains(l._href, 'gitlab.com') THEN 'code'
                      ELSE 'other' END,
                  'title': coalesce(l._title, '')}
        ) AS links
    FROM raw_entries
)
SELECT batch_id, id, count(*) AS copies,
    count(DISTINCT (title, abstract, authors, categories, updated_at, comments, doi, journal_ref, links)) AS distinct_versions,
    CAST(max(position) AS INTEGER) AS winning_position
FROM norm GROUP BY batch_id, id HAVING count(*) > 1
