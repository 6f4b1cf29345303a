SELECT r.request_id, r.paper_id, p.id IS NOT NULL AS found,
       p.title, p.abstract, p.authors, p.categories, p.updated_at
FROM lookup_requests r LEFT JOIN papers p ON p.id = r.paper_id
