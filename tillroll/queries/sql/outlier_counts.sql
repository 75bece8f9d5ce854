-- uses: purchase_lines
SELECT * EXCLUDE (sorted),
       len(list_filter(sorted, lambda value: value < lower_fence OR value > upper_fence)) AS outlier_count
FROM (SELECT column_name, sorted, len(sorted) AS value_count,
             sorted[floor((value_count - 1) * 0.25 + 0.5)::BIGINT + 1] AS q1,
             sorted[floor((value_count - 1) * 0.75 + 0.5)::BIGINT + 1] AS q3,
             q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
      FROM (SELECT unnest(['item_quantity', 'item_price']) AS column_name,
                   list_sort(coalesce(unnest([list(item_quantity) FILTER (item_quantity IS NOT NULL),
                                              list(item_price) FILTER (item_price IS NOT NULL)]), []))
                       AS sorted
            FROM purchase_lines WHERE item IS NOT NULL))
