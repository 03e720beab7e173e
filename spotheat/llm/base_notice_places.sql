WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, label, i - 1 AS word
    FROM worded, unnest(range(1, len(words) + 1)) AS starts (i),
        (VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
            (['all', 'rights', 'reserved'], 'reserved')) AS notices (phrase, label)
    WHERE words[i : i + len(phrase) - 1] = phrase
)
SELECT doc_id, len(any_value(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
