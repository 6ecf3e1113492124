"""Simple DuckDB reference implementations of the queries in :mod:`wattloom.llm.queries` that have exact results."""

from wattloom.llm.frames import WORD_PATTERN

WORDS_AFTER_SUBSTRING_DEDUP = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM placed
    ),
    judged AS (
        SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([words[i : i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM sized AS a JOIN sized AS b USING (shingle)
        WHERE a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION
        SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
           min(origin) AS component_id, (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
    FROM reached GROUP BY doc_id
"""
