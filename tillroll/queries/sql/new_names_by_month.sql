-- uses: purchase_lines
SELECT *, (sum(new_names) OVER (ORDER BY month))::BIGINT AS names_so_far
FROM (SELECT date_trunc('month', "timestamp")::DATE AS month, count(DISTINCT item) AS active_names,
             count(DISTINCT item) FILTER ("timestamp" = first_at) AS new_names
      FROM (SELECT item, "timestamp", min("timestamp") OVER (PARTITION BY item) AS first_at
            FROM purchase_lines WHERE item IS NOT NULL AND "timestamp" IS NOT NULL)
      GROUP BY ALL)
