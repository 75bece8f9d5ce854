-- uses: name_distances
SELECT name_id,
       (row_number() OVER (PARTITION BY name_id ORDER BY distance, neighbor_id))::INTEGER AS neighbor_rank,
       neighbor_id, distance
FROM name_distances QUALIFY neighbor_rank <= 14
