"""Reference SQL implementations of the corpus jobs, written for clarity rather than scale.

The queries use the DuckDB dialect and expect a ``documents`` view. They compare texts instead of
hashes and check every window instead of using anchors. Tests validate job output against them.
"""

_WORDS = r"""
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

_POSITIONS = "SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts"

REPEATED_PASSAGES_SQL = f"""
WITH texts AS ({_WORDS}), positions AS ({_POSITIONS}), passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM positions
), judged AS (
    SELECT doc_id, place, word,
        len(passage) = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS ({_WORDS}), positions AS ({_POSITIONS}), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM positions
), judged AS (
    SELECT doc_id, place, word, len(run) = 5 AND count(*) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM runs
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeated FROM judged
), word_figures AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (repeated) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, min(doc_id) OVER (PARTITION BY text) AS original, string_split(text, chr(10)) AS parts
        FROM texts), unnest(parts) AS part(line)
), hosts AS (
    SELECT source, count(DISTINCT text) AS pages FROM texts GROUP BY source
), counted AS (
    SELECT lines.*, len(normal) > 0
        AND count(DISTINCT original) OVER (PARTITION BY lines.source, normal) > greatest(5, 0.02 * pages) AS frequent
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), marked AS (
    SELECT *, bool_or(frequent) OVER (PARTITION BY original, normal) AS removed FROM counted
), line_figures AS (
    SELECT doc_id, count(*) FILTER (len(normal) > 0) - count(DISTINCT line) FILTER (len(normal) > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(len(normal)) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.3 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM texts JOIN word_figures USING (doc_id) JOIN line_figures USING (doc_id)
"""
