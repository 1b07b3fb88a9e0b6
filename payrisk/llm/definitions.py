"""Reference DuckDB SQL queries for the exact corpus metrics, used to test the operators."""

_PLAIN_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + range) AS n_repeated
    FROM (SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || digit)::INT + 1, 1)
                        FOR digit IN regexp_extract_all(bits, '.....')], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id::TEXT AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item, width,
           unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS phrase
    FROM items WHERE width > 0
), texts AS (
    SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, place, word,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS hit
          FROM places JOIN windows ON word = phrase[1] AND ahead[:width] = phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

LICENSE_NAMES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents
), names AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public'
                     AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS name
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY name IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(name) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM texts LEFT JOIN names USING (doc_id)
GROUP BY doc_id, n_words
"""
