WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM places
    WINDOW reading AS (PARTITION BY row_id ORDER BY place)
),
repeated AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
covered AS (SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_id),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        (n_words < 50)::BIGINT
            + 2 * (2 * n_repeat_words > n_words)::INT
            + 4 * (10 * n_symbols > n_words)::INT
            + 8 * (2 * n_dup_lines > len(lines))::INT
            + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
            + 32 * (2 * len(regexp_extract_all(body, '[\pL\pM]')) < word_chars)::INT
            + 64 * (10 * n_dup_lines > 3 * len(lines))::INT
            + 128 * (n_words > 100000)::INT AS failures
    FROM split LEFT JOIN covered USING (row_id)
)
SELECT * EXCLUDE (failures), failures % 4 > 0 AS base_failed, failures % 64 = 0 AS kept, failures, 'v2' AS policy
FROM measured
