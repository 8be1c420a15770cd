WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), places AS (
    SELECT doc_id, label,
           unnest([start FOR start IN range(len(words)) IF words[start + 1 : start + len(phrase)] = phrase]) AS start
    FROM texts JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
