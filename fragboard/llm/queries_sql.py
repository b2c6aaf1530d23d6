"""DuckDB equivalents of the `queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, {_lower_ascii(_URL_PART.format(1))} AS host, {_URL_PART.format(2)} AS path
    FROM pages
),
rules(verdict, suffix, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""

_WORDS = rf"""
regexp_extract_all({_lower_ascii("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} FROM documents),
items AS (SELECT item_id, {_WORDS}, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id::TEXT AS item_id,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word_no
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
