-- uses: purchase_lines
SELECT * EXCLUDE (line_no) FROM purchase_lines WHERE item IS NOT NULL AND item_type <> 'Не определена'
