"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORD_POSITIONS_CTE = r"""
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
worded AS (SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)"""


def _build_ngrams_sql(size: int) -> str:
    return f"""
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {size}"""


_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH worded AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM items WHERE size > 0
), text_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM items WHERE size > 0)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM text_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""

QUALITY_RULE_VERDICTS = rf"""
WITH {_WORD_POSITIONS_CTE},
windows AS ({_build_ngrams_sql(5)}),
twice AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words FROM twice, range(5) AS steps(step) GROUP BY doc_id
), raw_lines AS (
    SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM documents
), lines AS (
    SELECT *, regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000'),
        '[^\x20\x09-\x0D]+') AS normal
    FROM raw_lines WHERE len(normal) > 0
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS uses,
        uses > 5 AND 100 * uses > count(DISTINCT content) OVER (PARTITION BY source) AS frequent
    FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (frequent) AS n_removed_lines,
        sum(len(normal)) FILTER (frequent)::BIGINT AS n_removed_words
    FROM counted GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0) AS n_removed_words
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(10, n_words / 4) AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""

REPEATED_SPANS = f"""
WITH {_WORD_POSITIONS_CTE},
windows AS ({_build_ngrams_sql(20)}),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, place + step AS place FROM later, range(20) AS steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
