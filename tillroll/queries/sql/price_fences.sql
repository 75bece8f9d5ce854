-- The quartile fences of each product's prices.
SELECT name, n, sorted[floor((n - 1) * 0.25 + 0.5)::BIGINT + 1] AS q1,
       sorted[floor((n - 1) * 0.75 + 0.5)::BIGINT + 1] AS q3,
       q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM (SELECT name, count(*) AS n, list(price ORDER BY price) AS sorted
      FROM check_lines WHERE price IS NOT NULL GROUP BY name)
