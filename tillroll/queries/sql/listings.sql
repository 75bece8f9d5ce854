-- Every element of every page's list of receipts.
SELECT page_id, run_id, fetched_at, position::INTEGER AS position, listing.receipt_key AS receipt_key,
       listing.brand_id AS brand_id, listing.created_date AS created_date, listing.inn AS inn,
       listing.kkt_owner AS kkt_owner
FROM (SELECT page_id, run_id, fetched_at, unnest(receipts) AS listing,
             generate_subscripts(receipts, 1) - 1 AS position
      FROM receipt_pages)
