"""DuckDB versions of the corpus queries expressible in plain SQL, run against views named after the tables."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT DISTINCT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM ranked
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT doc_id, place, word, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT size) FROM windows)) AS size, ahead
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ahead
        FROM words
    )
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + runs.size)) AS place
    FROM runs JOIN windows ON runs.size = windows.size AND array_to_string(ahead[:runs.size], ' ') = run
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
