"""DuckDB versions of the corpus queries fully expressible in SQL. They compare text where the operators use hashes."""

_DOCUMENTS = """
docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text FROM documents)
"""
_FOLDED_WORDS = r"""
regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_DOCUMENTS},
texts AS (SELECT doc, doc_id, {_FOLDED_WORDS} AS words FROM docs),
items AS (SELECT item_id, {_FOLDED_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
        AS phrase
    FROM items
),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS words
    FROM placed
),
windows AS (
    SELECT doc, place, width, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
hit_words AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS hit FROM windows JOIN item_windows USING (phrase)
),
hits AS (
    SELECT doc, count(DISTINCT hit) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc)
"""

LINE_FREQUENCY_QUALITY = rf"""
WITH {_DOCUMENTS},
texts AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, split(text, chr(10)) AS parts FROM docs),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS phrase
    FROM placed
),
repeated AS (FROM windows WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
repeats AS (
    SELECT doc, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc, unnest(range(place, place + 5)) AS covered FROM repeated) GROUP BY doc
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_line_words,
        regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc, source, sha256(text) AS digest, unnest(parts) AS line FROM texts)
    WHERE n_line_words > 0
),
counted AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normal) AS n_texts,
        count(DISTINCT digest) OVER (PARTITION BY source) AS n_host_texts
    FROM lines
),
losses AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_again, count(*) FILTER (is_common) AS n_lost_lines,
        sum(n_line_words) FILTER (is_common) AS n_lost_words
    FROM (SELECT *, n_texts > 3 AND (200 * n_texts > n_host_texts OR n_texts > 15) AS is_common FROM counted)
    GROUP BY doc
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_again, 0) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words, coalesce(n_lost_words, 0)::BIGINT AS n_removed_words,
        coalesce(n_lost_lines, 0) AS n_removed_lines,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        n_removed_words > 0 AND n_words - n_removed_words < greatest(10, 0.3 * n_words) AS depleted
    FROM texts LEFT JOIN repeats USING (doc) LEFT JOIN losses USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_removed_words, n_removed_lines
FROM measured
"""
