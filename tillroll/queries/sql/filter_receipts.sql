-- uses: latest_listings, times
SELECT request_id, receipt_key, parsed_at AS created_at
FROM latest_listings l
LEFT JOIN times ON time_text = created_date
JOIN browse_requests r
  ON kind = 'list'
 AND (date_from IS NULL OR parsed_at::DATE >= date_from)
 AND (date_to IS NULL OR parsed_at::DATE <= date_to)
 AND (coalesce(r.inn, '') = '' OR l.inn = r.inn)
 AND (coalesce(r.kkt_owner, '') = '' OR contains(lower(l.kkt_owner), lower(r.kkt_owner)))
