SELECT check_lines.*, name_id, embedding
FROM check_lines
JOIN (SELECT name, min(name_id) AS name_id, arg_min(embedding, name_id) AS embedding
      FROM name_vectors GROUP BY name) USING (name)
