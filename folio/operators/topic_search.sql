-- Brute force: every query against every paper, all terms as substrings.
WITH docs AS (
    SELECT id, updated_at,
        lower(replace(concat_ws(chr(10), coalesce(title, ''), coalesce(abstract, ''), coalesce(comments, ''),
            coalesce(journal_ref, ''), array_to_string(coalesce(authors, []), chr(10)),
            array_to_string(coalesce(categories, []), chr(10))), 'İ', 'i')) AS txt
    FROM papers
),
q AS (
    SELECT query_id, list_distinct(list_transform(list_filter(regexp_split_to_array(regexp_replace(coalesce(query, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> ''), lambda t: lower(replace(coalesce(t, ''), 'İ', 'i')))) AS terms,
        CASE WHEN max_results > 0 THEN max_results ELSE 10 END AS lim
    FROM topic_queries
),
m AS (
    SELECT q.query_id, q.lim, d.id, d.updated_at FROM q, docs d
    WHERE len(q.terms) > 0 AND len(list_filter(q.terms, lambda t: NOT contains(d.txt, t))) = 0
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id FROM (
    SELECT query_id, lim, id, row_number() OVER (PARTITION BY query_id ORDER BY updated_at DESC, id ASC) AS rank FROM m
) WHERE rank <= lim
