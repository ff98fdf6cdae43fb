-- The base columns of the licence scan: where the three fixed phrases stand, for DuckDB.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM texts
), places AS (
    SELECT doc_id, place,
           CASE WHEN word = 'cc' AND second = 'by' THEN 'cc-by'
                WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
                WHEN word = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved'
           END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
