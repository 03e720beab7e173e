WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, i, md5_number(array_to_string(words[i : i + 49], ' ')) AS passage
    FROM worded, unnest(range(1, len(words) - 48)) AS starts (i)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 50)) AS i FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded)
    ANTI JOIN removed USING (doc_id, i)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
