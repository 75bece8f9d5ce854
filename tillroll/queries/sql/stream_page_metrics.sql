SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS total_pages,
       coalesce(sum(len(receipts)), 0)::BIGINT AS total_receipts,
       count(*) FILTER (coalesce(len(receipts), 0) = 0) AS empty_pages,
       count(*) FILTER (has_more IS NOT TRUE) AS final_pages
FROM receipt_pages GROUP BY ALL
