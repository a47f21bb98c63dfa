import random
import re
from collections import Counter

from ordermart.llm import queries, queries_sql
from ordermart.llm.quality_rules import RULES, Rule, apply_rules
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_tuples

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        "#😀\xa0",
        "|\t",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        " ".join(f"w{n % 90_000}" for n in range(100_000)),
    ]
    actual = sorted(
        collect_tuples(apply_rules(documents(spark, texts)), "doc_id", *METRIC_COLUMNS)
    )
    assert [row[1:] for row in actual] == list(map(measure, texts))


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the cat{n} sat on mat{n}" for n in range(10)]
    valid_text = "\n".join(lines)
    # Synthetic texts that each violate one rule.
    invalid_texts = {
        "length": "the cat sat on the mat",
        "word_length": valid_text.replace("cat", "cat" * 30),
        "symbols": valid_text.replace("sat", "sat#"),
        "letters": valid_text.replace("sat", "1 2 3"),
        "capitals": valid_text.upper(),
        "stop_words": valid_text.replace("the", "thy").replace("on", "upon"),
        "repeated_words": " ".join(lines * 2),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": valid_text.replace("\n", "... \n"),
    }
    assert list(invalid_texts) == [rule.name for rule in RULES]
    result_df = apply_rules(
        documents(spark, [valid_text, *invalid_texts.values()])
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "failed_rules", "kept") == [
        ([], True),
        *(([name], False) for name in invalid_texts),
    ]


def test_custom_rules_handle_edge_case_rows(spark):
    rows = [
        (None, "two words"),
        (1, "one"),
        (1, "one"),
        (2, None),
        (3, "now three words"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    valid_df = apply_rules(docs, [Rule("short", "n_words", low=1, high=2)]).where(
        "kept"
    )
    assert sort_rows(collect_tuples(valid_df, "doc_id")) == [(1,), (1,), (None,)]
    assert apply_rules(docs, []).where("kept").count() == len(rows)
    assert apply_rules(documents(spark, [])).isEmpty()


def test_query_matches_sql_without_shuffles_or_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.rule_verdicts(spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, queries_sql.RULE_VERDICTS))
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
