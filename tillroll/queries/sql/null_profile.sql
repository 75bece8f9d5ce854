-- uses: purchase_lines
SELECT count(*) AS row_count, 0::BIGINT AS basket_id_nulls, count(*) - count(source) AS source_nulls,
       count(*) - count(source_key) AS source_key_nulls, count(*) - count(line_no) AS line_no_nulls,
       count(*) - count("timestamp") AS timestamp_nulls, count(*) - count(brand_name) AS brand_name_nulls,
       count(*) - count(brand_type) AS brand_type_nulls, count(*) - count(item) AS item_nulls,
       count(*) - count(item_price) AS item_price_nulls,
       count(*) - count(item_quantity) AS item_quantity_nulls,
       count(*) - count(nullif(item_type, 'Не определена')) AS item_type_nulls,
       count(*) - count(total) AS total_nulls
FROM purchase_lines
