-- Every element of every body's list of items.
SELECT body_id, receipt_key, fetched_at, line_no::INTEGER AS line_no, element.name AS item,
       element.price AS item_price, element.quantity AS item_quantity
FROM (SELECT body_id, receipt_key, fetched_at, unnest(line_items) AS element,
             generate_subscripts(line_items, 1) - 1 AS line_no
      FROM fiscal_docs)
