SELECT run_id, count(*) FILTER (landed) AS total_pages,
       coalesce(sum(len(receipts)) FILTER (landed), 0)::BIGINT AS total_receipts,
       bool_or(landed AND has_more IS NOT TRUE) AS finished
FROM (SELECT *, page_num = count(*) FILTER (has_more) OVER earlier AS landed
      FROM (SELECT * FROM receipt_pages
            QUALIFY row_number() OVER (PARTITION BY run_id, page_num ORDER BY page_id) = 1)
      WINDOW earlier AS (PARTITION BY run_id ORDER BY page_num
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY run_id
