-- uses: listings, brand_dimension, explode_line_items, times
SELECT receipt_key AS source_key, line_no, parsed_at AS "timestamp", brand_name, brand_type, item,
       item_price, item_quantity, NULL::VARCHAR AS item_type, NULL::DOUBLE AS total
FROM listings
JOIN brand_dimension USING (brand_id)
JOIN explode_line_items USING (receipt_key)
LEFT JOIN times ON time_text = created_date
