-- uses: brand_entries
SELECT brand_id, version_no, brand_name, brand_type, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY brand_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY brand_id ORDER BY number))::BIGINT AS version_no
      FROM (SELECT *, row_number() OVER seen AS number,
                   lag([brand_name, brand_type]) OVER seen IS DISTINCT FROM [brand_name, brand_type] AS starts
            FROM brand_entries WHERE brand_id IS NOT NULL
            WINDOW seen AS (PARTITION BY brand_id ORDER BY fetched_at, page_id, position)))
GROUP BY brand_id, version_no, brand_name, brand_type
