WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
),
wanted AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE doc_id IS NOT NULL
),
ahead AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ten AS next FROM placed
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
phrases AS MATERIALIZED (
    SELECT doc_id, place, array_to_string(string_split(next, ' ')[:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM wanted)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM phrases JOIN wanted USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
