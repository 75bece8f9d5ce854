-- uses: refresh_scraped_lines, normalize_checks, item_labels
SELECT date_trunc('month', "timestamp")::DATE AS month, source, coalesce(own, usual) AS item_type,
       count(*) AS line_count, count(usual) FILTER (own IS NULL) AS filled_count,
       coalesce(sum(item_price * item_quantity), 0) AS spend
FROM (SELECT 'json' AS source, "timestamp", item, item_price, item_quantity, NULL AS own
      FROM refresh_scraped_lines
      UNION ALL
      SELECT 'csv', "timestamp", item, item_price, item_quantity, nullif(item_type, 'Не определена')
      FROM normalize_checks)
LEFT JOIN item_labels USING (item)
WHERE item IS NOT NULL
GROUP BY ALL
