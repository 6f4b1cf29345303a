-- Public view of the papers named by removal requests.
SELECT id, title, abstract, authors, categories, updated_at FROM papers
WHERE id IN (SELECT paper_id FROM removal_requests WHERE paper_id IS NOT NULL)
