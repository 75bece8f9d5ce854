-- The distinct names of each check, with the number of checks that hold the name.
SELECT check_id, name, count(*) OVER (PARTITION BY name) AS baskets
FROM check_lines WHERE check_id IS NOT NULL AND name IS NOT NULL GROUP BY check_id, name
