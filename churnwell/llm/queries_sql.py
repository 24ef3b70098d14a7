"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
),
phrases AS (
    SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
),
hit AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (width, phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hits, list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS ids
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_FILTER = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
parsed AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
