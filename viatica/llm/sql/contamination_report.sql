WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place : place + 9], ' ') AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE item_id IS NOT NULL AND len(words) > 0
),
stretches AS (
    SELECT doc_id, place, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT width FROM windows), unnest(generate_series(1, len(words) - width + 1)) AS places(place)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS varchar))) AS items
    FROM stretches JOIN windows USING (phrase), unnest(range(place, place + width)) AS covered(word)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
