-- uses: name_distances
SELECT *, row_number() OVER (ORDER BY core_distance DESC, name_id) AS isolation_rank
FROM (SELECT name_id, coalesce(list_max(min(distance, 30)), 0) AS core_distance
      FROM name_vectors LEFT JOIN name_distances USING (name_id) GROUP BY name_id)
