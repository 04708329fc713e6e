"""DuckDB reference queries that give exact expected results for tests. Not designed to scale."""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM places
    QUALIFY place + 19 <= size
), later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([
            array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS content
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
        FROM windows d JOIN windows b USING (content)
        WHERE b.is_item AND NOT d.is_item
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, list(number) OVER run AS numbers, list(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')
    ) OVER run AS contents
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW run AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last_number, contents[1 : size] AS content
    FROM windows JOIN (VALUES (1), (2), (3)) sizes(size) ON size <= len(contents)
), later AS (
    SELECT * FROM runs
    WHERE len(content) = 3
        OR len(regexp_extract_all(array_to_string(content, ' '), '[^\x20\x09-\x0D]+')) > 50
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS gone
    FROM later
), judged AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS previous_gone
    FROM lines LEFT JOIN removed USING (doc_id, number)
)
SELECT doc_id, count(gone) AS n_removed,
    count(gone) FILTER (previous_gone IS NULL) AS n_runs,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')
    END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""
