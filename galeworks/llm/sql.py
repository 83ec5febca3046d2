"""DuckDB reference SQL that computes the exact expected results for the corpus query tests."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INTEGER + 1]
           FOR n IN range(32)
       ], '') AS payload_digest,
       IF(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, 1 AS n_requests
FROM payloads
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWERCASE_TEXT)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH split AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS site_pages,
           text IS NULL AS is_null, string_split({_TEXT}, chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS pages,
           len({_WORDS.format("line")}) > 0 AND pages >= 3 AND 50 * pages > site_pages AS dropped
    FROM lines
)
SELECT doc_id, source,
       IF(is_null, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS text,
       count(*) FILTER (dropped) AS n_dropped_lines
FROM judged GROUP BY doc_id, source, is_null
"""
