-- uses: name_distances
SELECT name_id, item_type, coalesce(n, 0)::INTEGER AS votes, nearest_distance
FROM name_vectors
LEFT JOIN (SELECT name_id, neighbor_type AS item_type, count(*) AS n,
                  min(min(distance)) OVER (PARTITION BY name_id) AS nearest_distance
           FROM (SELECT * FROM name_distances WHERE neighbor_type IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY name_id ORDER BY distance, neighbor_id) <= 15)
           GROUP BY name_id, neighbor_type
           QUALIFY row_number() OVER (PARTITION BY name_id ORDER BY count(*) DESC, neighbor_type) = 1)
    USING (name_id)
WHERE nullif(category, 'Не определена') IS NULL
