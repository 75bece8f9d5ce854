-- uses: listings
SELECT receipt_key, listed AS listings, bodies, listed * bodies AS copies, body_versions
FROM (SELECT receipt_key, count(*) AS listed FROM listings GROUP BY ALL)
JOIN (SELECT receipt_key, sum(n)::BIGINT AS bodies, count(*) AS body_versions
      FROM (SELECT receipt_key, line_items, count(*) AS n FROM fiscal_docs GROUP BY ALL)
      GROUP BY ALL) USING (receipt_key)
WHERE listed * bodies > 1
