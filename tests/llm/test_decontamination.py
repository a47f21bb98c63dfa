"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest

from ordermart.llm import decontamination, queries
from ordermart.llm.decontamination import decontaminate, find_leaks, flag_contamination
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, collect_tuples

ITEM_SCHEMA = "item_id LONG, text STRING"
DISTANCE_QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to see {1}, and {1} walks {4} {5} to see {0}. "
    "How much further than {1} did {0} go?"
)
PRICE_QUESTION_TEMPLATE = (
    "A shop sells every lamp for {} and gives {} off on the first day of the sale. "
    "What is the new price?"
)
FACTUAL_PASSAGE = (
    "The river rises in the northern hills, runs through three lakes and a long gorge, turns east "
    "below the old mill and reaches the sea beside a town that was once known for its salt."
)
BENCHMARK_ITEMS = [
    (1, DISTANCE_QUESTION_TEMPLATE.format("Alice", "Bob", 3, "km", 2, "km")),
    (2, PRICE_QUESTION_TEMPLATE.format("$40", "15%")),
    (3, FACTUAL_PASSAGE),
    (3, FACTUAL_PASSAGE),
    (4, "Too short."),
    (5, None),
    (7, "Who wrote Pride and Prejudice?"),
    (8, "12 + 30"),
    (6, "Solve: 17 + 4 * (93 - 8) / 51 - 2"),
    (None, "Which planet has the longest day of them all?"),
]

# Case name -> (passage, ID of the leaked item, whether the item was reparameterised).
CONTAMINATED_CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], 1, False),
    "upper case": (BENCHMARK_ITEMS[0][1].upper(), 1, False),
    "other punctuation": (
        FACTUAL_PASSAGE.replace(",", " —").replace(" ", "!!\n"),
        3,
        False,
    ),
    "part of an item": (" ".join(FACTUAL_PASSAGE.split()[8:22]), 3, False),
    "new values": (
        DISTANCE_QUESTION_TEMPLATE.format(
            "Mary Ann", "Zoë", "two hundred", "miles", 1.5, "miles"
        ),
        1,
        True,
    ),
    "attached units": (
        PRICE_QUESTION_TEMPLATE.format("€1,299.50", "5 percent"),
        2,
        True,
    ),
    "only numbers": (BENCHMARK_ITEMS[-2][1], 6, False),
    "numbers without their signs": ("solve 17 4 93 8 51 2", 6, False),
    "a sum with new numbers": ("Solve: 1 + 2 * (3 - 4) / 5 - 6", 6, True),
    "a sum in other signs": ("Solve: 1+2×(3−4)÷5-6", 6, True),
    "hyphens and stars": (
        FACTUAL_PASSAGE.replace(", ", " * ").replace(" ", "-"),
        3,
        False,
    ),
    "a short item": ("Too short.", 4, False),
    "a short question": ("Who wrote Pride and Prejudice? Is it known?", 7, False),
    "a short sum": ("12+30", 8, False),
    "item without id": (BENCHMARK_ITEMS[-1][1], None, False),
}
CLEAN_CASES = {
    "one name for two": DISTANCE_QUESTION_TEMPLATE.format(
        "Eve", "Eve", 3, "km", 2, "km"
    ),
    "two units for one": DISTANCE_QUESTION_TEMPLATE.format(
        "Eve", "Max", 3, "km", 2, "hours"
    ),
    "a common phrase": "It was on the first day of the year.",
    "part of a short item": "Who wrote Pride?",
    "a short sum's numbers": "12, 30",
    "only slots": "Ann 3 km Bo 4 km Cy 5 km Di 6 km Ed 7 km",
    "another sum": "Solve: 1 * 2 - (3 + 4) - 5 / 6",
    "shuffled words": " ".join(sorted(FACTUAL_PASSAGE.split())),
}


@pytest.fixture(scope="module")
def flags(spark):
    generator = TextGenerator(1)
    passages = {
        name: case[0] for name, case in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    docs_df = documents(
        spark,
        [f"{generator.text(3)} {p} {generator.text(3)}" for p in passages.values()],
    )
    rows_by_id = collect_by_doc_id(
        flag_contamination(docs_df, frame(spark, ITEM_SCHEMA, BENCHMARK_ITEMS))
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(passages)}


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_detects_contaminated_documents(flags, name):
    row = flags[name]
    assert (row["n_items"], row["item_id"], row["reparameterised"]) == (
        1,
        *CONTAMINATED_CASES[name][1:],
    )


@pytest.mark.parametrize("name", CLEAN_CASES)
def test_similar_but_clean_documents_are_not_flagged(flags, name):
    assert not flags[name]["contaminated"]


def test_decontaminate_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (3, "twice"),
        (3, "twice"),
        (4, "$"),
        (5, "7 %"),
    ]
    contaminated_rows = [
        (6, f"{TextGenerator(2).text(40_000)} {FACTUAL_PASSAGE}"),
        (None, FACTUAL_PASSAGE),
        (7, FACTUAL_PASSAGE),
        (7, FACTUAL_PASSAGE),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    clean_df = decontaminate(
        docs_df, with_conflicting_columns(frame(spark, ITEM_SCHEMA, BENCHMARK_ITEMS))
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(clean_df, "doc_id", "text")) == sort_rows(
        clean_rows
    )


def test_common_phrase_creates_no_candidates_but_counts_towards_coverage(
    spark, monkeypatch
):
    prefix = "which of the following statements is true about".split()
    topics = [f"topic{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    questions = [
        prefix + [topic + letter for letter in "abcdefghijkl"] for topic in topics
    ]
    items = [
        (item_id or None, " ".join(words)) for item_id, words in enumerate(questions)
    ]
    excerpts = [questions[0], questions[7][:13], questions[8][:12]]
    docs_df = documents(
        spark, [" ".join(words) for words in excerpts + [prefix + ["it"]] * 200]
    )
    original_matches = decontamination._matches
    match_counts = []

    def spy_on_matches(*args):
        matches_df = original_matches(*args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(decontamination, "_matches", spy_on_matches)
    leaks_df = find_leaks(docs_df, frame(spark, ITEM_SCHEMA, items))
    assert sorted(collect_tuples(leaks_df, "row_id", "item_id", "coverage")) == [
        (0, None, 1),
        (1, 7, 0.65),
    ]
    num_windows = sum(len(words) - decontamination.WINDOW + 1 for words in excerpts)
    assert match_counts == [num_windows * len(decontamination.READINGS)]


def test_finds_all_items_with_identical_ngrams(spark):
    items = [
        (n, DISTANCE_QUESTION_TEMPLATE.format("Alice", "Bob", n, "km", 2, "km"))
        for n in range(5)
    ]
    docs_df = documents(
        spark,
        [DISTANCE_QUESTION_TEMPLATE.format("Eve", "Max", 70, "miles", 9, "miles")],
    )
    leaks_df = find_leaks(docs_df, frame(spark, ITEM_SCHEMA, items))
    assert sorted(collect_tuples(leaks_df, "item_id", "coverage")) == [
        (n, 1) for n in range(5)
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contamination(
        documents(spark, [FACTUAL_PASSAGE]), frame(spark, ITEM_SCHEMA, [])
    )
    assert collect_tuples(flags_df, "contaminated", "n_items") == [(False, 0)]


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")

    def read_normalized_texts(table_name, id_column):
        rows = collect_tuples(
            queries.read_table(spark, data_dir, table_name), id_column, "text"
        )
        return {
            row_id: " ".join(re.findall(r"\w+", text.casefold()))
            for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    actual = collect_tuples(
        queries.contamination_flags(spark, data_dir), "doc_id", "contaminated"
    )
    assert dict(actual) == expected and any(expected.values())
