-- uses: listings
SELECT run_id, total_pages, missing_pages, total_receipts, count(receipt_key) AS total_keys_processed,
       count(receipt_key) FILTER (has_body) AS fiscal_records_fetched,
       count(DISTINCT receipt_key) FILTER (NOT has_body) AS pending_keys,
       count(receipt_key) FILTER (sighting = 1) AS new_keys
FROM (SELECT run_id, count(*) AS total_pages,
             max(page_num)::BIGINT + 1 - count(DISTINCT page_num) AS missing_pages,
             coalesce(sum(len(receipts)), 0)::BIGINT AS total_receipts
      FROM receipt_pages GROUP BY run_id)
LEFT JOIN (SELECT run_id, receipt_key,
                  EXISTS (FROM fiscal_docs d WHERE d.receipt_key = l.receipt_key) AS has_body,
                  row_number() OVER (PARTITION BY receipt_key ORDER BY fetched_at, page_id) AS sighting
           FROM listings l) USING (run_id)
GROUP BY ALL
