"""Brute-force DuckDB reference queries for the corpus jobs' exact results or exact columns."""

NEAR_COPY_CLASSES = r"""
WITH RECURSIVE
split AS (SELECT doc_id, text, regexp_extract_all(lower(text), '\S+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place
          FROM split WHERE len(words) > 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, relative) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, relative FROM reached JOIN links USING (doc_id) WHERE relative < other
)
SELECT doc_id,
       (SELECT min(relative) FROM reached r WHERE r.doc_id = s.doc_id) AS class_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links,
       if(len(words) > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS copy_of
FROM split s
"""

# Texts are hex-encoded (two characters per byte) and split into overlapping blocks.
REPEATED_PASSAGES = """
WITH spelled AS MATERIALIZED (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS bytes FROM documents
),
blocks AS MATERIALIZED (
    SELECT doc_id, base, substr(bytes, 2 * base + 1, 600) AS block
    FROM (SELECT *, unnest(range(0, strlen(bytes) // 2, 200)) AS base FROM spelled)
),
windows AS (
    SELECT doc_id, base + step AS place, substr(block, 2 * step + 1, 200) AS content
    FROM (SELECT *, unnest(range(least(strlen(block) // 2, 200))) AS step FROM blocks)
),
judged AS (
    SELECT doc_id, place, left(content, 2) AS byte,
           strlen(content) = 200
               AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS cut
    FROM judged
),
edged AS (
    SELECT *, lag(cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS was FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (cut) AS n_removed,
       count(*) FILTER (cut AND NOT was) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT cut), '')))
           AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""

# Every ten hex digits of the digest are encoded as eight base32 characters.
ARCHIVE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(sha1(payload), 1 + i // 8 * 10, 10))::BIGINT
                    >> (35 - i % 8 * 5)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to, 'ok' AS status
FROM grouped
"""

# A space serves as the end-of-text token because no word can contain one. DuckDB has no CRC-32, so
# the held-out IDs are read from a ``held_out(doc_id)`` table.
UNIGRAM_BASELINE = r"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""

URL_RULES = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
split AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS u
    FROM pages
),
parts AS (SELECT page_id, lower(u.host) AS host, u.path AS path FROM split)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, verdict
FROM parts p LEFT JOIN rules r ON suffix('.' || p.host, '.' || r.host) AND prefix(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
