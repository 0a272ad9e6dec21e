WITH worded AS (
    SELECT *, regexp_extract_all(
               regexp_replace(
                   lower(text),
                   '[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}'
                       || '\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]',
                   ' \0 ', 'g'),
               '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)
),
texts AS (SELECT id AS doc_id, words FROM worded WHERE NOT is_item),
items AS (SELECT row_number() OVER () AS item, id AS item_id, words FROM worded WHERE is_item),
equal_words AS (
    SELECT doc_id, item, item_id, n_words, place, place - item_place AS diagonal,
           least(n_words, doc_words - diagonal) - greatest(0, -diagonal) AS side_by_side
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    JOIN (
        SELECT item, item_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS item_place
        FROM items
    ) USING (word)
    JOIN (SELECT doc_id, len(words) AS doc_words FROM texts) USING (doc_id)
    WHERE side_by_side >= least(n_words, 13)
),
windows AS (
    SELECT doc_id, item_id, diagonal, list(place) OVER (
               PARTITION BY doc_id, item, diagonal ORDER BY place
               RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING) AS places
    FROM equal_words
    QUALIFY len(places) >= if(n_words >= 13, 11, n_words - (n_words >= 8)::INT)
),
alignments AS (
    SELECT doc_id, item_id, len(list_distinct(flatten(list(places)))) AS matched_words
    FROM windows
    GROUP BY doc_id, item_id, diagonal
)
SELECT doc_id, count(matched_words) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
       coalesce(max(matched_words), 0) AS matched_words
FROM documents LEFT JOIN alignments USING (doc_id)
GROUP BY doc_id
