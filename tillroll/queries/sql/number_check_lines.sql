SELECT row_number() OVER (ORDER BY check_id NULLS LAST, name NULLS LAST, category NULLS LAST,
                                   price NULLS LAST, item_count NULLS LAST) - 1 AS row_no, *
FROM check_lines
