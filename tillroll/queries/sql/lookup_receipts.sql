-- uses: latest_listings, latest_bodies, body_items
SELECT request_id, line_no, r.receipt_key,
       CASE WHEN l.page_id IS NULL THEN 'unknown' WHEN b.body_id IS NULL THEN 'no_body' ELSE 'found' END
           AS status,
       brand_id, created_date, inn, kkt_owner, item, item_price, item_quantity
FROM lookup_requests r
LEFT JOIN latest_listings l ON l.receipt_key = r.receipt_key
LEFT JOIN latest_bodies b ON b.receipt_key = l.receipt_key
LEFT JOIN body_items i ON i.body_id = b.body_id
