-- uses: listings, times
SELECT page_id, position, fetched_at, receipt_key, brand_id, parsed_at AS created_at, inn, kkt_owner
FROM listings LEFT JOIN times ON time_text = created_date
