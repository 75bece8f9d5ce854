-- uses: listings
SELECT count(receipt_key) AS total_keys_processed,
       count(*) FILTER (receipt_key IN (SELECT receipt_key FROM fiscal_docs)) AS fiscal_records_fetched
FROM listings
