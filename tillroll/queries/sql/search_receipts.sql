-- uses: latest_listings, latest_bodies, body_items, brand_dimension, times
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY parsed_at DESC NULLS LAST, receipt_key) - 1
           AS position,
       receipt_key, parsed_at AS created_at, count(*) OVER (PARTITION BY request_id) AS match_count
FROM (SELECT DISTINCT request_id, receipt_key, coalesce(page_offset, 0)::BIGINT AS first,
             coalesce(page_size, 50) AS size
      FROM (SELECT receipt_key, brand_name AS text FROM latest_listings JOIN brand_dimension USING (brand_id)
            UNION SELECT receipt_key, item FROM body_items SEMI JOIN latest_bodies USING (body_id))
      JOIN browse_requests
        ON kind = 'search' AND search_text <> '' AND contains(lower(text), lower(search_text)))
JOIN latest_listings USING (receipt_key)
LEFT JOIN times ON time_text = created_date
QUALIFY first >= 0
    AND row_number() OVER (PARTITION BY request_id ORDER BY parsed_at DESC NULLS LAST, receipt_key)
        BETWEEN first + 1 AND first + size
