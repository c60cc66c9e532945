WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
    SELECT doc_id, word, place,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER behind AS is_removed
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM texts
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
