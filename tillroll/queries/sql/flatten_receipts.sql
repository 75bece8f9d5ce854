-- uses: listings
SELECT page_id, p.run_id, p.fetched_at, position, receipt_key, brand_id, created_date, inn, kkt_owner
FROM receipt_pages p LEFT JOIN listings USING (page_id)
