SELECT check_id, stated_sum, coalesce(n, 0) AS line_count, line_sum,
       CASE WHEN sums IS NULL THEN 'no_header'
            WHEN n IS NULL THEN 'no_lines'
            WHEN sums > 1 THEN 'conflicting_headers'
            WHEN stated_sum IS NULL OR has_gap THEN 'incomplete'
            WHEN abs(stated_sum - line_sum) > 0.01 THEN 'mismatch'
            ELSE 'ok' END AS status
FROM (SELECT check_id, max(check_sum) AS stated_sum, count(DISTINCT check_sum) AS sums
      FROM check_headers GROUP BY ALL)
FULL JOIN (SELECT check_id, count(*) AS n, sum(price * item_count) AS line_sum,
                  bool_or(price IS NULL OR item_count IS NULL) AS has_gap
           FROM check_lines GROUP BY ALL) USING (check_id)
WHERE check_id IS NOT NULL
