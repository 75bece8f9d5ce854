-- uses: head_words
SELECT name, own_type, head_word, majority_type, coalesce(own_type, majority_type) AS item_type,
       head_word IS NULL OR (own_type <> majority_type) IS TRUE AS needs_review
FROM head_words
LEFT JOIN (SELECT head_word, own_type AS majority_type FROM head_words WHERE own_type IS NOT NULL
           GROUP BY head_word, own_type
           QUALIFY row_number() OVER (PARTITION BY head_word ORDER BY count(*) DESC, own_type) = 1)
    USING (head_word)
