-- uses: filter_receipts
SELECT request_id, position, receipt_key, created_at, matches > first + size AS has_more
FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS matches,
             row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, receipt_key) - 1
                 AS position
      FROM filter_receipts)
JOIN (SELECT request_id, coalesce(page_size, 10)::BIGINT AS size, coalesce(page_num, 0) * size AS first
      FROM browse_requests) USING (request_id)
WHERE first >= 0 AND position >= first AND position < first + size
