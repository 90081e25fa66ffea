"""DuckDB equivalents of the ``jobs`` reports that can be expressed in SQL. IDs are assumed to be unique."""

COMMON_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

WEB_ARCHIVE_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY html) AS original, unhex(sha1(html))::BIT::TEXT AS bits FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[first:first + 4])::INT] FOR first IN range(1, 160, 5)],
        '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM ranked"""

_REACHED = "reached AS (SELECT id, id AS other FROM items UNION SELECT id, b FROM reached JOIN links ON a = other)"

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
sound AS MATERIALIZED (
    FROM items
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])),
links AS (
    SELECT one.id AS a, two.id AS b FROM sound one JOIN sound two ON one.id != two.id
    WHERE list_cosine_similarity(one.vector, two.vector) >= 0.9),
{_REACHED}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS component_id,
    id = min(other) AS kept
FROM reached GROUP BY id"""

SHINGLE_JACCARD_JOIN = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
items AS (
    SELECT id, list_distinct([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM worded),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT one.id AS a, two.id AS b FROM postings one JOIN postings two USING (shingle) WHERE one.id != two.id
    GROUP BY one.id, two.id, one.size, two.size HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))),
{_REACHED}
SELECT id AS doc_id, len(shingles) AS n_shingles, (SELECT min(other) FROM reached WHERE id = items.id) AS component_id,
    (SELECT count(*) FROM links WHERE a = id) AS n_links
FROM items"""
