-- The real category on most check lines of each name.
SELECT name, category AS usual FROM check_lines WHERE category <> 'Не определена' GROUP BY name, category
QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category) = 1
