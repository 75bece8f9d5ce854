-- uses: listings
SELECT source, time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                              || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
                 AND abs(minutes) <= 18 * 60 AND time_text NOT LIKE '0000%'
            THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - to_minutes(minutes)
       END AS parsed_at,
       occurrences
FROM (SELECT source, time_text, count(*) AS occurrences,
             regexp_extract(time_text, '[+-]\d\d:\d\d$') AS zone_text,
             coalesce(try_cast(zone_text[1:3] AS INTEGER) * 60
                      + try_cast(zone_text[1] || zone_text[5:6] AS INTEGER), 0) AS minutes
      FROM (SELECT 'json' AS source, created_date AS time_text FROM listings
            UNION ALL SELECT 'csv', check_datetime FROM check_headers)
      WHERE time_text IS NOT NULL
      GROUP BY source, time_text)
