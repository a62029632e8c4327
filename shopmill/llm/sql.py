"""DuckDB SQL that groups near-duplicate documents by comparing all pairs that share a shingle."""

from string import ascii_lowercase, ascii_uppercase

from shopmill.llm.corpus import WORD_PATTERN

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM (
            SELECT doc_id, len(words) AS length, unnest(words) AS word,
                generate_subscripts(words, 1) AS place
            FROM texts
        )
        QUALIFY place <= greatest(length - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), overlapping AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a.doc_id, other
        FROM overlapping JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS group_rows
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY ALL
"""
