SELECT count(*) AS total_pages, coalesce(sum(len(receipts)), 0)::BIGINT AS total_receipts FROM receipt_pages
