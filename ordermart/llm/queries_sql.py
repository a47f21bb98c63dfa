"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from ordermart.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SIMILARITY_COMPONENTS = f"""WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c) AS shingle
    FROM (
        SELECT doc_id, unnest(w[:greatest(len(w) - 2, 1)]) AS a, unnest(w[2:]) AS b,
            unnest(w[3:]) AS c
        FROM worded)
    WHERE a IS NOT NULL),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

RULE_VERDICTS = rf"""WITH
parted AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, list(word) OVER eight AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parted)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeats FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM windows
        QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1)
    GROUP BY 1),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        len(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeats, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 20, 'length', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
            if(n_symbols > 0.1 * n_words, 'symbols', NULL),
            if(len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 0.3 * n_words,
                'letters', NULL),
            if(len(regexp_extract_all(body, '\p{{Lu}}')) > 0.4 * word_chars, 'capitals', NULL),
            if(len([w FOR w IN words IF lower(w) IN {sorted(STOP_WORDS)}]) < 0.02 * n_words,
                'stop_words', NULL),
            if(n_repeat_words > 0.3 * n_words, 'repeated_words', NULL),
            if(n_dup_lines > 0.3 * len(lines), 'repeated_lines', NULL),
            if(len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•]\s')]) > 0.9 * len(lines),
                'bullet_lines', NULL),
            if(len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) > 0.3 * len(lines),
                'ellipsis_lines', NULL)) AS failed_rules
    FROM parted LEFT JOIN repeated USING (doc_id))
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM measured"""

# Computes the unigram columns of `language_model_scores`. Requires a `training` table of document ids.
UNIGRAM_SCORES = f"""WITH
tokens AS (
    SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') || [' ']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY 1),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY 1"""
