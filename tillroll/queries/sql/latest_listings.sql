-- uses: listings
SELECT * FROM listings WHERE receipt_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY receipt_key ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
