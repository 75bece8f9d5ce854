-- uses: times
SELECT *, lag(month) OVER history AS previous_month,
       median_price / lag(median_price) OVER history AS price_ratio
FROM (SELECT name, month, count(*) AS line_count,
             list(price ORDER BY price)[floor((count(*) - 1) * 0.5 + 0.5)::BIGINT + 1] AS median_price
      FROM check_lines
      JOIN (SELECT check_id, date_trunc('month', min(parsed_at))::DATE AS month
            FROM check_headers JOIN times ON time_text = check_datetime GROUP BY ALL) USING (check_id)
      WHERE name IS NOT NULL AND price > 0 AND month IS NOT NULL
      GROUP BY name, month)
WINDOW history AS (PARTITION BY name ORDER BY month)
