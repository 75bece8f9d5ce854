-- uses: latest_listings, latest_bodies, body_items, brand_dimension, times
SELECT l.receipt_key AS source_key, line_no, parsed_at AS "timestamp", brand_name, brand_type, item,
       item_price, item_quantity
FROM latest_listings l
JOIN brand_dimension USING (brand_id)
JOIN latest_bodies USING (receipt_key)
LEFT JOIN body_items USING (body_id)
LEFT JOIN times ON time_text = created_date
