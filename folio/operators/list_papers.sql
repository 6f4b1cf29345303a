-- First page of 20, newest first.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY updated_at DESC, id ASC) AS rank, id, title, abstract, authors, categories, updated_at
    FROM papers
) WHERE rank <= 20
