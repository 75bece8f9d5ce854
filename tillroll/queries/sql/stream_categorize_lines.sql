-- uses: body_items, decided_types, usual_types
SELECT body_id, line_no, receipt_key, item, coalesce(decided, usual) AS item_type,
       CASE WHEN decided IS NOT NULL THEN 'decision' WHEN usual IS NOT NULL THEN 'name' ELSE 'none' END
           AS type_origin
FROM body_items LEFT JOIN decided_types d ON d.name = item LEFT JOIN usual_types u ON u.name = item
