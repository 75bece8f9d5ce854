-- uses: listings, latest_listings
SELECT receipt_key, brand_id, created_date, inn, kkt_owner, first_seen, last_seen, times_listed
FROM latest_listings
JOIN (SELECT receipt_key, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS times_listed
      FROM listings GROUP BY ALL) USING (receipt_key)
