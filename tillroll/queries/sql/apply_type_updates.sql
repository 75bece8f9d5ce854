-- uses: decided_types
SELECT check_id, name, price, item_count, nullif(category, 'Не определена') AS old_type,
       coalesce(decided, old_type) AS item_type, item_type IS DISTINCT FROM old_type AS changed
FROM check_lines LEFT JOIN decided_types USING (name)
