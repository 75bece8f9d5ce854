-- uses: purchase_lines
SELECT coalesce(strftime("timestamp", '%Y-%m'), 'unknown') AS month, source, count(*) AS line_count,
       count(item) AS named_count, count(DISTINCT source_key) AS receipt_count,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM purchase_lines GROUP BY ALL
