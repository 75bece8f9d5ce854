-- uses: normalize_scraped_receipts, normalize_checks
SELECT 'json' AS source, * FROM normalize_scraped_receipts
UNION ALL BY NAME
SELECT 'csv' AS source, * REPLACE (source_key::VARCHAR AS source_key) FROM normalize_checks
