-- uses: latest_listings, latest_bodies, body_items, brand_entries
SELECT brand_id, brand_name, count(*) AS basket_count, avg(coalesce(len(line_items), 0)) AS mean_size,
       max(coalesce(len(line_items), 0)) AS max_size, coalesce(sum(amount), 0) AS spend
FROM latest_listings
JOIN latest_bodies USING (receipt_key)
LEFT JOIN (SELECT body_id, sum(item_price * item_quantity) AS amount FROM body_items GROUP BY ALL)
    USING (body_id)
LEFT JOIN (SELECT brand_id, min(brand_name) AS brand_name FROM brand_entries GROUP BY ALL) USING (brand_id)
GROUP BY ALL
