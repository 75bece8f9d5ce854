-- uses: times
SELECT check_id AS source_key, parsed_at AS "timestamp", shop_name AS brand_name, NULL::VARCHAR AS brand_type,
       name AS item, price AS item_price, item_count AS item_quantity, category AS item_type,
       check_sum AS total
FROM check_headers LEFT JOIN check_lines USING (check_id) LEFT JOIN times ON time_text = check_datetime
