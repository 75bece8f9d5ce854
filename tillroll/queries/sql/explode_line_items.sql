-- uses: body_items
SELECT body_id, d.receipt_key, d.fetched_at, line_no, item, item_price, item_quantity
FROM fiscal_docs d LEFT JOIN body_items USING (body_id)
