"""DuckDB reference queries that independently compute the exact parts of some jobs' output."""

WORD_AND_LINE_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: line ~ '(?s).*[^\x20\x09-\x0D].*')
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS content
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
