-- uses: normalize_checks
SELECT item, item_type AS usual FROM normalize_checks WHERE item_type <> 'Не определена'
GROUP BY item, item_type
QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, item_type) = 1
