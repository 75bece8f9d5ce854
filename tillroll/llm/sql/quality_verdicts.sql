WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda first: words[first:first + 2])) AS three
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts (shift)
    GROUP BY doc_id
), checked AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'too_short', NULL),
            if(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL)) AS failed_rules
    FROM split LEFT JOIN repeated USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS size, count(*) FILTER (failed_rules <> '')::DOUBLE AS failed
    FROM checked WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum(failed) / sum(size) AS mean,
        ((sum(failed * failed / size) - sum(failed) * mean) / (mean * (1 - mean)) - (count(*) - 1))
            / (sum(size) - sum(size * size) / sum(size) - (count(*) - 1)) AS correlation,
        1 / if(isfinite(correlation), least(greatest(correlation, 1e-6), 0.5), 1e-6) - 1 AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (failed + mean * strength) / (size + strength) AS rate, 1 - rate < 0.5 * (1 - mean) AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    failed_rules, rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM checked LEFT JOIN verdicts USING (source)
