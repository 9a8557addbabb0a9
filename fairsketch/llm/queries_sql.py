"""DuckDB reference implementations of the corpus queries, where expressible in SQL. Written for clarity, not scale."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# All text_likelihoods columns except the recurrent model's score.
UNIGRAM_LIKELIHOODS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           list_append({_WHITESPACE_WORDS}, '') AS tokens
    FROM documents),
tokens AS (SELECT doc, doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, n
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
stretches AS (
    SELECT doc, place, width, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(run) >= width),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS hit
    FROM stretches JOIN windows USING (width, phrase)),
found AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WHITESPACE_WORDS} AS words FROM documents),
placed AS (SELECT doc, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
commons AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM commons JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reached(doc, other) AS (
    SELECT doc, doc FROM docs UNION SELECT doc, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(theirs.doc_id) AS component_id
FROM docs own JOIN reached USING (doc) LEFT JOIN sizes USING (doc) JOIN docs theirs ON theirs.doc = reached.other
GROUP BY own.doc, own.doc_id, size
"""
