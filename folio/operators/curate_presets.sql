-- Brute force: every preset against every paper.
WITH docs AS (
    SELECT id, updated_at,
        lower(replace(concat_ws(chr(10), coalesce(title, ''), coalesce(abstract, ''), coalesce(comments, ''),
            coalesce(journal_ref, ''), array_to_string(coalesce(authors, []), chr(10)),
            array_to_string(coalesce(categories, []), chr(10))), 'İ', 'i')) AS txt
    FROM papers
),
sig AS (
    SELECT
        *,
        CAST(contains(fa, 'evaluation') AS INTEGER) + CAST(contains(fa, 'experiment') AS INTEGER) + CAST(contains(fa, 'benchmark') AS INTEGER) + CAST(contains(fa, 'ablation') AS INTEGER) + CAST(contains(fa, 'baseline') AS INTEGER) + CAST(contains(fa, 'dataset') AS INTEGER) + CAST(contains(fa, 'metric') AS INTEGER) AS n,
        regexp_matches(coalesce(comments, ''), '(?i)(accepted|to appear|camera[- ]?ready|proceedings)') AS acc,
        (coalesce(doi, '') <> '' OR coalesce(journal_ref, '') <> '') AS pub,
        (len(list_filter(coalesce(links, []), lambda l: l.type = 'code')) > 0
            OR regexp_matches(coalesce(abstract, ''), 'https?://(github\.com|gitlab\.com)/[^\t\n\f\r ]')
            OR regexp_matches(coalesce(comments, ''), 'https?://(github\.com|gitlab\.com)/[^\t\n\f\r ]')
            OR len(list_filter(coalesce(links, []), lambda l: regexp_matches(coalesce(l.url, ''), 'https?://(github\.com|gitlab\.com)/[^\t\n\f\r ]'))) > 0) AS code,
        coalesce(TRY_CAST(regexp_replace(regexp_extract(id, '(?s)^.*v(.*[1-9].*)$', 1), '[^0-9]', '', 'g') AS BIGINT), 1) AS version
    FROM (SELECT *, lower(replace(coalesce(abstract, ''), 'İ', 'i')) AS fa, lower(replace(coalesce(title, ''), 'İ', 'i')) AS ft FROM papers)
),
scored AS (
    SELECT
        *,
        ((acc OR pub OR n >= 3) AND n >= 2) AS gate,
        (CASE WHEN acc THEN 30 ELSE 0 END
         + CASE WHEN pub THEN 20 ELSE 0 END
         + CASE WHEN n >= 3 THEN 15 ELSE 0 END
         + CASE WHEN (contains(fa, 'ablation') OR contains(fa, 'baseline')) THEN 10 ELSE 0 END
         + CASE WHEN (contains(fa, 'dataset') OR contains(fa, 'benchmark')) THEN 10 ELSE 0 END
         + CASE WHEN code THEN 10 ELSE 0 END
         + CASE WHEN (contains(fa, 'limitation') OR contains(fa, 'assumption') OR contains(fa, 'constraint')) THEN 5 ELSE 0 END
         + CASE WHEN version >= 2 THEN 5 ELSE 0 END
         - CASE WHEN (contains(fa, 'revolutionary') OR contains(fa, 'groundbreaking') OR contains(fa, 'first ever') OR contains(fa, 'first-ever'))
                  OR (contains(ft, 'revolutionary') OR contains(ft, 'groundbreaking') OR contains(ft, 'first ever') OR contains(ft, 'first-ever')) THEN 10 ELSE 0 END
         - CASE WHEN (contains(fa, 'framework') OR contains(fa, 'perspective')) AND n = 0 THEN 25 ELSE 0 END) AS raw,
        list_filter([
            CASE WHEN acc THEN '+30 接收信号' END,
            CASE WHEN pub THEN '+20 DOI/期刊引用' END,
            CASE WHEN n >= 3 THEN '+15 强实证(评估词>=3)' END,
            CASE WHEN (contains(fa, 'ablation') OR contains(fa, 'baseline')) THEN '+10 消融/基线实验' END,
            CASE WHEN (contains(fa, 'dataset') OR contains(fa, 'benchmark')) THEN '+10 数据集/基准测试' END,
            CASE WHEN code THEN '+10 代码链接' END,
            CASE WHEN (contains(fa, 'limitation') OR contains(fa, 'assumption') OR contains(fa, 'constraint')) THEN '+5 局限性讨论' END,
            CASE WHEN version >= 2 THEN '+5 多版本迭代' END,
            CASE WHEN (contains(fa, 'revolutionary') OR contains(fa, 'groundbreaking') OR contains(fa, 'first ever') OR contains(fa, 'first-ever'))
                   OR (contains(ft, 'revolutionary') OR contains(ft, 'groundbreaking') OR contains(ft, 'first ever') OR contains(ft, 'first-ever')) THEN '-10 夸大营销词' END,
            CASE WHEN (contains(fa, 'framework') OR contains(fa, 'perspective')) AND n = 0 THEN '-25 纯框架无评估' END
        ], lambda x: x IS NOT NULL) AS details
    FROM sig
),
final AS (SELECT *, CAST(least(greatest(raw, 0), 100) AS INTEGER) AS sc FROM scored),
p AS (SELECT name, list_distinct(list_transform(list_filter(regexp_split_to_array(regexp_replace(coalesce(query, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> ''), lambda t: lower(replace(coalesce(t, ''), 'İ', 'i')))) AS terms, min_score, max_age_days FROM topic_presets)
SELECT p.name, f.id, f.sc AS score, f.details AS score_details
FROM p, docs d JOIN final f ON f.id = d.id
WHERE len(p.terms) > 0 AND len(list_filter(p.terms, lambda t: NOT contains(d.txt, t))) = 0
    AND f.gate AND f.sc >= p.min_score
    AND (p.max_age_days <= 0 OR f.updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - to_days(p.max_age_days))
