-- Keyword queries of reader questions.
WITH k AS (
    SELECT question_id,
        list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i')), '[\p{L}\p{Nd}]+'),
            lambda t: length(t) > 1 AND NOT list_contains(['a', 'an', 'and', 'any', 'are', 'as', 'at', 'be', 'by', 'can',
                'do', 'does', 'for', 'from', 'has', 'have', 'how', 'in', 'is', 'it', 'of', 'on', 'or', 'that', 'the',
                'these', 'this', 'to', 'use', 'what', 'when', 'where', 'which', 'who', 'why', 'with', 'about',
                'there', 'recent', 'latest', 'new', 'paper', 'papers', 'work'], t)) AS toks
    FROM reader_questions
),
d AS (SELECT question_id, list_filter(toks, lambda x, i: list_position(toks, x) = i)[1:6] AS keywords FROM k)
SELECT question_id, keywords, array_to_string(keywords, ' ') AS query FROM d
