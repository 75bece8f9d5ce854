-- Every element of every page's list of brands; a page without any counts as one null entry.
SELECT page_id, fetched_at, position, brand.id AS brand_id, brand.name AS brand_name,
       brand.description AS brand_type
FROM receipt_pages
LEFT JOIN (SELECT page_id, unnest(brands) AS brand, generate_subscripts(brands, 1) AS position
           FROM receipt_pages) USING (page_id)
