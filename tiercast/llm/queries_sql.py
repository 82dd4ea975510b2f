"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from tiercast.llm.queries import URL_RULES


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(pattern: str) -> str:
    text = _lower("coalesce(text, '')")
    return f"regexp_extract_all({text}, '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_PLAIN_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_RULES = ", ".join(str(tuple(rule)) for rule in URL_RULES)
_REACHED = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, vec_id = coalesce(smallest, vec_id) AS kept
FROM embeddings LEFT JOIN components ON id = vec_id"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {_RULES}),
urls AS (
    SELECT page_id, {_lower("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT id, other FROM shared JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.size + b.size - n_shared)
),{_REACHED}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       coalesce(smallest, doc_id) AS component_id, doc_id = coalesce(smallest, doc_id) AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_PLAIN_WORDS} AS words FROM benchmark),
item_windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM item_windows)
),
hit_words AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM stretches JOIN item_windows USING (size, passage)
),
hits AS (SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item) AS found FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(found), ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
