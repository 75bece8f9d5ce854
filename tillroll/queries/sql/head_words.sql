-- uses: body_items, usual_types
SELECT name, usual AS own_type, if(count(*) OVER (PARTITION BY word) >= 50, word, NULL) AS head_word
FROM (SELECT name, nullif(lower(regexp_extract(name, '\pL+')), '') AS word
      FROM (SELECT name FROM check_lines UNION SELECT item FROM body_items) WHERE name IS NOT NULL)
LEFT JOIN usual_types USING (name)
