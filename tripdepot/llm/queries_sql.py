"""DuckDB reference queries that define the expected output of the deterministic corpus jobs."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT reachable.doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
       reachable.doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes ON sizes.doc_id = reachable.doc_id GROUP BY reachable.doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 100 AND page_id > first_id AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM marked
"""
