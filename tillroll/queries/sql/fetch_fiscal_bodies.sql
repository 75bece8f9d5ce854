-- uses: listings, latest_bodies
SELECT receipt_key, times_listed, if(body_id IS NULL, 'pending', 'fetched') AS status, body_id,
       if(body_id IS NULL, NULL, coalesce(len(line_items), 0)) AS line_count
FROM (SELECT receipt_key, count(*) AS times_listed FROM listings WHERE receipt_key IS NOT NULL GROUP BY ALL)
LEFT JOIN latest_bodies USING (receipt_key)
