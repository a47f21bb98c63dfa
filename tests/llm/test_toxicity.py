"""Tests for toxicity scoring. The toxic sentences are synthetic."""

import math
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import queries, sentence_svm, string_kernel
from ordermart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, collect_tuples

LABELLED_SCHEMA = "text STRING, toxic INT"
INSULTS = ["nitwit", "blockhead", "numbskull", "dunce"]


@pytest.fixture(scope="module")
def machine(spark):
    generator = TextGenerator(1)
    clean_rows = [(generator.text(1), 0) for _ in range(400)]
    clean_rows += [
        ("The block is ahead.", 0),
        ("They dance once.", 0),
        (None, 1),
        ("", 0),
        ("?", None),
    ]
    toxic_rows = [
        (" ".join([*generator.words(4), word, *generator.words(3)]), 1)
        for word in INSULTS * 15
    ]
    return fit_toxicity(
        frame(spark, LABELLED_SCHEMA, clean_rows + toxic_rows + toxic_rows[:5])
    )


def test_kernel_matches_reference_implementation():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            skipped = (
                positions[-1] - positions[0] + 1 - string_kernel.SUBSEQUENCE_LENGTH
            )
            if skipped <= string_kernel.MAX_SKIPPED:
                weights[tuple(padded[pos] for pos in positions)] += (
                    string_kernel.DECAY**skipped
                )
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    words = [
        "nitwit",
        "nitxwit",
        "",
        "a",
        "ab",
        "aaaaaaa",
        "banana",
        "bandana",
        "grüße",
    ]
    vectors = list(map(extract_features, words))
    expected = [
        [sum(a[key] * b[key] for key in a) ** 2 for b in vectors] for a in vectors
    ]
    assert np.allclose(
        string_kernel.LandmarkIndex(words).kernel(words), expected, atol=1e-5
    )


@pytest.mark.parametrize(
    ("limit", "shares"), [(100, {1}), (2_000, {3, 4}), (9_000, {6})]
)
def test_samples_sentences_evenly_across_toxic_words(limit, shares):
    words = ["".join(letters) for letters in product("bcdfghjq", repeat=3)]
    texts = words * 7 + [TextGenerator(seed).text(1) for seed in range(50)]
    sentences = sentence_svm.split_sentences(pa.array(texts))
    is_toxic = np.arange(len(texts)) < 7 * len(words)
    budget = sentence_svm.SentenceBudget(limit)
    _, toxic_word_ids, _ = sentence_svm._sample_toxic_sentences(
        sentences, is_toxic, budget
    )
    sample_counts = Counter(sentences.words[toxic_word_ids])
    assert sample_counts.keys() == set(words) and set(sample_counts.values()) == shares


def test_detects_obfuscated_insults(spark, machine):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block-head",
        "blockxhead",
        "numbbskull",
    ]
    obfuscated += ["numb7sk_ull", "nitzwit", "dunnce"]
    benign = ["block", "ahead", "number", "dance", "with"]
    docs = documents(spark, [f"Ka lo {word} mi ne." for word in obfuscated + benign])
    scored = collect_by_doc_id(score_toxicity(docs, machine))
    flagged = [
        word for n, word in enumerate(obfuscated + benign) if scored[n]["predicted"]
    ]
    assert flagged == obfuscated


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, machine):
    long_text = TextGenerator(2).text(30_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "Ka lo."),
        (3, long_text),
        (4, "x" * 500_000),
        *[(5, "...")] * 2,
    ]
    toxic_rows = [(3, f"{long_text} You blockhead."), (None, "numbskull")]
    docs = with_conflicting_columns(documents(spark, clean_rows + toxic_rows))
    filtered_df = drop_toxic(docs, machine)
    assert filtered_df.columns == docs.columns
    assert sort_rows(collect_tuples(filtered_df, "doc_id", "text")) == sort_rows(
        clean_rows
    )


@pytest.mark.parametrize(
    "rows", [[], [("dunce", 1)], [("fine", 0)], [("a", 1), ("?", 0)]]
)
def test_predicts_non_toxic_with_degenerate_training_data(spark, rows):
    model = fit_toxicity(frame(spark, LABELLED_SCHEMA, rows))
    scores = collect_tuples(
        score_toxicity(documents(spark, ["dunce", None]), model), "score"
    )
    assert [0 <= score < 0.5 for (score,) in scores] == [True, True]


def test_held_out_recall_and_specificity_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    labels = collect_tuples(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic"
    )
    held_out = [(label, scored[n]) for n, label in labels if scored[n]["held_out"]]
    confusion_matrix = Counter((label, row["predicted"]) for label, row in held_out)
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
