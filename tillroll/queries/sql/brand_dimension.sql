-- uses: brand_entries
SELECT brand_id, brand_name, brand_type, (sum(count(*)) OVER brand)::BIGINT AS sightings,
       count(*) OVER brand AS variants
FROM brand_entries
GROUP BY brand_id, brand_name, brand_type
WINDOW brand AS (PARTITION BY brand_id)
QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY brand_name NULLS LAST, brand_type NULLS LAST) = 1
