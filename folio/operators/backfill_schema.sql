-- Stored rows in the current schema with later columns defaulted.
SELECT id, title, abstract, authors, categories, updated_at,
    coalesce(comments, '') AS comments, coalesce(doi, '') AS doi, coalesce(journal_ref, '') AS journal_ref,
    coalesce(links, []) AS links, coalesce(score, 0) AS score, coalesce(score_details, []) AS score_details, created_at
FROM papers
