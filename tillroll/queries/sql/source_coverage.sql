-- uses: purchase_lines
SELECT source, count(*) AS n_lines, count(item) AS n_named, count(DISTINCT item) AS n_items,
       count(nullif(item_type, 'Не определена')) AS n_labelled,
       count(DISTINCT item) FILTER (sources = 2) AS n_shared_items
FROM purchase_lines
LEFT JOIN (SELECT item, count(DISTINCT source) AS sources FROM purchase_lines GROUP BY item) USING (item)
GROUP BY source
