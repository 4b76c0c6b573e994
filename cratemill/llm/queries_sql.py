"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item, size, unnest([array_to_string(words[i : i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE item IS NOT NULL AND size > 0)
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE item IS NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE item IS NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS whole, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
