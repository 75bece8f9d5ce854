SELECT shop_name,
       (row_number() OVER (PARTITION BY shop_name ORDER BY check_count DESC, name))::INTEGER AS item_rank,
       name, check_count
FROM (SELECT shop_name, name, count(DISTINCT check_id) AS check_count
      FROM check_headers JOIN check_lines USING (check_id)
      WHERE shop_name IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
QUALIFY item_rank <= 10
