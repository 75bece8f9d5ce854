SELECT name, len(categories) AS category_count, list_sum(counts)::BIGINT AS labelled_lines,
       categories[1] AS top_category, counts[1] AS top_lines,
       categories[2] AS second_category, counts[2] AS second_lines
FROM (SELECT name, list(category ORDER BY n DESC, category) AS categories, list(n ORDER BY n DESC) AS counts
      FROM (SELECT name, category, count(*) AS n FROM check_lines
            WHERE name IS NOT NULL AND category <> 'Не определена' GROUP BY ALL)
      GROUP BY name HAVING count(*) > 1)
