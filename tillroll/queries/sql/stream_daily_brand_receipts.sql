-- uses: listings, times
SELECT parsed_at::DATE AS purchase_day, brand_id, count(DISTINCT receipt_key) AS receipt_count
FROM listings JOIN times ON time_text = created_date
WHERE receipt_key IS NOT NULL AND parsed_at IS NOT NULL GROUP BY ALL
