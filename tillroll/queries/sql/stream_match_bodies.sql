-- uses: listings
SELECT page_id, position, l.receipt_key, body_id,
       (epoch_us(d.fetched_at) - epoch_us(l.fetched_at)) // 1000000 AS wait_seconds
FROM listings l
LEFT JOIN fiscal_docs d
       ON d.receipt_key = l.receipt_key
      AND d.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 24 HOURS
WHERE l.receipt_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id, position ORDER BY d.fetched_at, body_id) = 1
