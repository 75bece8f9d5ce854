-- uses: listings, brand_entries
SELECT record_kind, outcome, count(found) AS record_count
FROM (VALUES ('listing', 'no_brand'), ('listing', 'unknown_brand'), ('listing', 'no_body'),
             ('listing', 'matched'), ('body', 'no_listing'), ('body', 'matched'), ('header', 'no_lines'),
             ('header', 'matched'), ('line', 'no_header'), ('line', 'matched')) kinds(record_kind, outcome)
LEFT JOIN (SELECT 'listing' AS record_kind, 1 AS found,
                  CASE WHEN brand_id IS NULL THEN 'no_brand'
                       WHEN (brand_id IN (SELECT brand_id FROM brand_entries)) IS NOT TRUE THEN 'unknown_brand'
                       WHEN receipt_key IN (SELECT receipt_key FROM fiscal_docs) THEN 'matched'
                       ELSE 'no_body' END AS outcome
           FROM listings
           UNION ALL
           SELECT 'body', 1, if(receipt_key IN (SELECT receipt_key FROM listings), 'matched', 'no_listing')
           FROM fiscal_docs
           UNION ALL
           SELECT 'header', 1, if(check_id IN (SELECT check_id FROM check_lines), 'matched', 'no_lines')
           FROM check_headers
           UNION ALL
           SELECT 'line', 1, if(check_id IN (SELECT check_id FROM check_headers), 'matched', 'no_header')
           FROM check_lines) USING (record_kind, outcome)
GROUP BY ALL
