-- uses: purchase_lines, item_labels
SELECT source, source_key, line_no, item, item_price, item_quantity, coalesce(own, usual) AS item_type,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN usual IS NOT NULL THEN 'name' ELSE 'none' END AS type_origin
FROM (SELECT *, nullif(item_type, 'Не определена') AS own FROM purchase_lines WHERE item IS NOT NULL)
LEFT JOIN item_labels USING (item)
