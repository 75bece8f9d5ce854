-- The last body fetched for each receipt.
SELECT * FROM fiscal_docs WHERE receipt_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY receipt_key ORDER BY fetched_at DESC, body_id DESC) = 1
