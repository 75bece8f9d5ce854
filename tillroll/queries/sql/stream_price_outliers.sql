-- uses: price_fences, body_items
SELECT body_id, line_no, item, item_price, lower_fence, upper_fence
FROM body_items JOIN price_fences ON name = item
WHERE n >= 4 AND (lower_fence - item_price > 1e-6 OR item_price - upper_fence > 1e-6)
