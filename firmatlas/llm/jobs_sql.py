"""Brute-force DuckDB reference queries for the corpus jobs. Columns that SQL cannot express are omitted."""


def _extract_words_sql(pattern: str) -> str:
    lowercase_sql = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_ALPHANUMERIC_WORDS_SQL = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NON_SPACE_WORDS_SQL = _extract_words_sql(r"[^\x20\x09-\x0D]+")

CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_NON_SPACE_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[i : i + 3] FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared.n >= 80 * (l.n + r.n - shared.n)),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, component_id = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

BASE_LICENCES_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])),
places AS (
    SELECT doc_id, label,
           unnest([i - 1 FOR i IN range(1, len(words)) IF words[i : i + len(phrase) - 1] = phrase]) AS place
    FROM docs, phrases WHERE list_has_all(words, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
