-- Every ordered pair of different names, by brute force. Only for checking small tables.
SELECT a.name_id, b.name_id AS neighbor_id, nullif(b.category, 'Не определена') AS neighbor_type,
       list_distance(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS distance
FROM name_vectors a JOIN name_vectors b ON a.name_id <> b.name_id
