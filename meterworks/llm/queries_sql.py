"""Unoptimised DuckDB reference SQL for the corpus query columns that have an exact definition."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

LICENSE_NAME_POSITIONS_SQL = rf"""
    WITH files AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ), places AS (
        SELECT doc_id, place - 1 AS place, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER file = 'license' THEN word
            WHEN [word, lead(word) OVER file, lead(word, 2) OVER file] = ['general', 'public', 'license'] THEN 'gpl'
        END AS label
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM files)
        WINDOW file AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM files LEFT JOIN places USING (doc_id) GROUP BY 1, 2"""

SHINGLE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[place:place + 2], ' ')
            FOR place IN range(1, greatest(len(words) - 1, 2)) IF words != []
        ]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    ), postings AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle)
        GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS root FROM sets
        UNION SELECT partner, root FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, len(shingles) AS n_shingles, min(root) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2"""
