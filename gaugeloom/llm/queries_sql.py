"""Simple DuckDB SQL reference implementations of the corpus queries, used to compute expected results in tests."""

_WORDS = r"""
regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{}')
"""
_ALPHANUMERIC_WORDS = _WORDS.format(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _WORDS.format(r"[^\x20\x09-\x0D]+")

TRIGRAM_SCORES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts),
grams AS (
    SELECT doc_id, place, n, array_to_string(words[place - n + 1:place], ' ') AS gram
    FROM (SELECT *, unnest(range(1, least(place, 3) + 1)) AS n FROM places)),
counted AS (SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS seen FROM grams),
sizes AS (SELECT doc_id, len(words) AS n_words, sum(len(words)) OVER () - len(words) AS other_words FROM texts),
scored AS (
    SELECT g.doc_id, coalesce(max(g.n) FILTER (g.seen > 0), 0) AS matched, max(g.n) - matched AS steps_back,
           coalesce(max_by(g.seen / coalesce(c.seen, other_words), g.n) FILTER (g.seen > 0),
                    1 / (other_words + 1)) AS ratio
    FROM counted g JOIN sizes USING (doc_id)
    LEFT JOIN counted c ON c.doc_id = g.doc_id AND c.place = g.place - 1 AND c.n = g.n - 1
    GROUP BY g.doc_id, g.place, other_words)
SELECT doc_id, n_words, count(*) FILTER (steps_back > 0) AS n_backed_off, count(*) FILTER (matched = 0) AS n_unknown,
       coalesce(sum(log10(ratio * 0.4 ** steps_back)), 0) AS log10_score,
       10 ** (-log10_score / nullif(n_words, 0)) AS perplexity
FROM sizes LEFT JOIN scored USING (doc_id) GROUP BY doc_id, n_words
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')),
split AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, s.host, s.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(verdict, length(r.host || r.path)), 'allow') AS verdict
FROM split s LEFT JOIN rules r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
GROUP BY ALL
"""

NEAR_COPY_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS place FROM texts WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, words[place:place + n - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM items WHERE n > 0)),
runs AS (
    SELECT doc_id, place, n, words[place:place + n - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS place FROM texts, (SELECT DISTINCT n FROM windows))),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (n, run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
