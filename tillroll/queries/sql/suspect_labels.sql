SELECT name_id, own_type, min(distance) FILTER (centre_type = own_type) AS own_distance,
       first(centre_type ORDER BY distance, centre_type) FILTER (centre_type <> own_type) AS nearest_type,
       min(distance) FILTER (centre_type <> own_type) AS nearest_distance
FROM (SELECT name_id, category AS own_type, centre_type, list_distance(embedding::DOUBLE[], centre) AS distance
      FROM name_vectors
      JOIN (SELECT category AS centre_type, list(mean ORDER BY axis) AS centre
            FROM (SELECT category, axis, avg(value::DOUBLE) AS mean
                  FROM (SELECT category, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS axis
                        FROM name_vectors)
                  GROUP BY ALL)
            GROUP BY ALL) ON category <> 'Не определена' AND centre_type <> 'Не определена')
GROUP BY name_id, own_type HAVING nearest_distance < own_distance
