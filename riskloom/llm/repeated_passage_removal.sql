-- A word goes if it lies in 50 consecutive words that a document with a smaller id has too.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, md5(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ) AS content
    FROM placed
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows
), judged AS (
    SELECT doc_id, place, word,
        coalesce(bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING), FALSE) AS is_removed
    FROM placed LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM worded LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
