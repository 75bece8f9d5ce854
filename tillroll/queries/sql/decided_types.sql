-- The latest real category decided for each name.
SELECT name, category AS decided FROM type_updates WHERE category <> 'Не определена'
QUALIFY row_number() OVER (PARTITION BY name ORDER BY decided_at DESC, update_id DESC) = 1
