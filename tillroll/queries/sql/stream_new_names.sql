-- uses: body_items
SELECT item AS name, min(fetched_at) AS first_seen, count(*) AS line_count
FROM body_items ANTI JOIN name_vectors v ON v.name = item WHERE item IS NOT NULL GROUP BY item
