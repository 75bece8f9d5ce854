SELECT name_id, item_type,
       if(item_type IS NULL, -1, dense_rank() OVER (ORDER BY item_type NULLS LAST) - 1)::INTEGER AS label_code
FROM (SELECT name_id, nullif(category, 'Не определена') AS item_type FROM name_vectors)
