"""Heuristic quality rules: a table of thresholds compiled into one projection.

All rules are built-in Spark expressions over each row's text, so there is no shuffle and no
Python runs on the executors. The metrics follow Rae et al. 2021 (Gopher), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du en est et il la le les pas pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())


class Rule(NamedTuple):
    """Inclusive `low` and `high` bounds on `measure`, optionally divided by `per`."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", low=20),
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("letters", "n_letterless_words", per="n_words", high=0.3),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.02),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, all metrics, the `failed_rules` names and a `kept` flag for each row.

    Null text is treated as empty, so all its metrics are 0. A ratio with a zero denominator never
    violates a rule. Texts are never truncated. Rows are evaluated independently, so null and
    duplicate ids pass through. Only the `doc_id` and `text` columns are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # `inline` computes the metrics once; otherwise a filter on `kept` would recompute them per rule.
    metrics = docs.select(
        "doc_id", F.inline(F.array(_compute_metrics(text, stop_words)))
    )
    violations = [F.when(_violates_rule(rule), F.lit(rule.name)) for rule in rules]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return metrics.select(
        "*",
        failed_rules.alias("failed_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    )


def _violates_rule(rule: Rule) -> Column:
    value = F.try_divide(rule.measure, rule.per) if rule.per else F.col(rule.measure)
    return (value < F.lit(rule.low)) | (value > F.lit(rule.high))


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def build_metrics_struct(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letterless_words": F.regexp_count(
                text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": count_matching(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_bullet_lines": count_matching(
                lines, lambda line: line.rlike(r"^\s*+[-*•]\s")
            ),
            "n_ellipsis_lines": count_matching(lines, _ends_in_ellipsis),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return _let(tokenized, build_metrics_struct)


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows (word n-grams) that occur more than once.

    If all window hashes are distinct there can be no duplicates, so the sort is skipped.
    """
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_windows, i - 1)
            next_item = F.get(sorted_windows, i + 1)
            return (item["window"] == prev_item["window"]) | (
                item["window"] == next_item["window"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(duplicate_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    window_hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(
            _let(
                _let(
                    F.sort_array(F.transform(starts, build_window)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), body)[0]
