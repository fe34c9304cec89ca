"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

_WORDS_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_EXPR = "coalesce(text, '')"
_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256({_TEXT_EXPR}) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY {_TEXT_EXPR})
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           {_ASCII_LOWER_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

# The columns of ``quality_rules`` that do not depend on the fitted estimates.
QUALITY_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, {_TEXT_EXPR} AS text, {_WORDS_TEMPLATE.format(_TEXT_EXPR)} AS words,
           [l FOR l IN string_split({_TEXT_EXPR}, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c,
               generate_subscripts(words, 1) AS place
        FROM texts
    )
    WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
