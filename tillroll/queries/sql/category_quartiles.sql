SELECT item_type, column_name, value_count, sorted[1] AS min_value,
       sorted[floor((value_count - 1) * 0.25 + 0.5)::BIGINT + 1] AS q1,
       sorted[floor((value_count - 1) * 0.5 + 0.5)::BIGINT + 1] AS median,
       sorted[floor((value_count - 1) * 0.75 + 0.5)::BIGINT + 1] AS q3, sorted[value_count] AS max_value
FROM (SELECT item_type, column_name, count(value) AS value_count,
             list(value ORDER BY value NULLS LAST) AS sorted
      FROM (SELECT nullif(category, 'Не определена') AS item_type,
                   unnest(['price', 'item_count']) AS column_name, unnest([price, item_count]) AS value
            FROM check_lines)
      GROUP BY ALL)
