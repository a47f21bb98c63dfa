import math
from collections import Counter, defaultdict

import pytest

from ordermart.llm import kneser_ney, queries
from ordermart.llm.frames import scratch_tables
from ordermart.llm.quality_classifier import classify_quality
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def trigrams(text):
    words = text.split()
    tokens = [
        w + "+" * (words[max(n - 2, 0) : n] == [w, w]) for n, w in enumerate(words)
    ]
    padded = ["<s>", "<s>", *tokens, "</s>"]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(gram for text in texts for gram in trigrams(text))
        self.after, self.discounts = defaultdict(dict), {}
        for order in (3, 2, 1):
            for gram, count in counts.items():
                self.after[gram[:-1]][gram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(gram[1:] for gram in counts)

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.after[()]) + 1)
        )
        if not (counts := self.after.get(context)):
            return lower_order_prob
        word_discounts = {
            w: self.discounts[len(context) + 1][min(c, 3)] for w, c in counts.items()
        }
        discounted_count = counts.get(word, 0) - word_discounts.get(word, 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        log_probs = [
            math.log(self.chance(gram[:-1], gram[-1])) for gram in trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_perplexities_match_reference_model(spark):
    generator = TextGenerator(1)
    trusted = [" ".join(generator.words(size)) for size in range(80)]
    unseen = [" ".join(generator.words(size)) for size in (1, 2, 50, 300)]
    eval_texts = [*trusted[:4], trusted[-1], *unseen, "never seen ka lo", "ka " * 20]
    reference = ReferenceKneserNeyModel(trusted)
    vocabulary = [*reference.after[()], "unknown"]
    assert sum(
        reference.chance(("ka", "lo"), word) for word in vocabulary
    ) == pytest.approx(1)
    with scratch_tables(spark) as materialize:
        model = kneser_ney.fit(documents(spark, trusted), materialize)
        docs = documents(spark, eval_texts).selectExpr("doc_id AS row_id", "text")
        actual = sorted(
            collect_tuples(kneser_ney.compute_perplexities(docs, model, text_bytes=0))
        )
    assert [value for _, value in actual] == pytest.approx(
        list(map(reference.perplexity, eval_texts))
    )


def test_rejects_low_quality_text_and_classifies_each_edge_case_row(spark):
    xa, yo = TextGenerator(2), TextGenerator(3, "yo")
    trusted = [(None, xa.text(12), "xa") for _ in range(150)]
    trusted += [(None, yo.text(6), "yo") for _ in range(40)] + [
        (None, None, None),
        (1, "", "xa"),
    ]
    duplicate_row = (5, xa.text(10), "xa")
    # The low-quality texts are synthetic.
    low_quality_texts = [
        " ".join(f"{w}###" for w in xa.words(80)),
        " ".join(f"{w} " * 30 for w in xa.words(30)),
    ]
    valid_rows = [
        (1, xa.text(10), "xa"),
        (2, yo.text(10), "yo"),
        (3, xa.text(10), None),
        duplicate_row,
        duplicate_row,
    ]
    valid_rows += [(4, xa.text(30_000), "xa"), (None, xa.text(10), "xa")]
    valid_rows += [(6, "ein ganz neues Wort", "de")]
    invalid_rows = [
        (1, low_quality_texts[0], "xa"),
        (None, low_quality_texts[1], "xa"),
        (7, None, None),
        (8, " \n", "xa"),
    ]
    docs = with_conflicting_columns(documents(spark, valid_rows + invalid_rows))
    actual = collect_records(classify_quality(docs, documents(spark, trusted)))
    assert Counter((row["doc_id"], row["kept"]) for row in actual) == Counter(
        [(row[0], True) for row in valid_rows]
        + [(row[0], False) for row in invalid_rows]
    )
    assert len({row["threshold"] for row in actual if row["lang"] in ("xa", "yo")}) == 2


def test_threshold_adapts_to_unseen_language_but_not_to_low_quality_text(spark):
    xa, yo = TextGenerator(2), TextGenerator(3, "yo")
    trusted_df = documents(
        spark, [(0, xa.text(12), lang) for lang in ["xa"] * 150 + ["rare"] * 9]
    )
    # The low-quality text is synthetic.
    low_quality_text = " ".join(f"{word}###" for word in xa.words(80))
    invalid_rows = [(0, low_quality_text, None), (0, low_quality_text, "rare")] + [
        (0, low_quality_text, "few"),
        (0, low_quality_text, "many"),
    ] * 50
    valid_rows = [(1, xa.text(10), lang) for lang in ["few"] * 3 + ["many"] * 25]
    valid_rows += [(1, yo.text(10), "yo") for _ in range(25)]
    result_df = classify_quality(
        documents(spark, valid_rows + invalid_rows), trusted_df
    )
    assert Counter(collect_tuples(result_df, "doc_id", "kept")) == {
        (1, True): len(valid_rows),
        (0, False): len(invalid_rows),
    }


def test_rejects_only_blank_documents_without_trusted_text(spark):
    result_df = classify_quality(
        documents(spark, ["some words", ""]), documents(spark, [])
    )
    assert sorted(collect_tuples(result_df, "doc_id", "kept")) == [
        (0, True),
        (1, False),
    ]


def test_classifies_documents_outside_trusted_set(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    kept_by_doc_id = {
        n: row["kept"]
        for n, row in collect_by_doc_id(
            queries.perplexity_verdicts(spark, data_dir)
        ).items()
    }
    labels = collect_by_doc_id(queries.read_table(spark, data_dir, "labels"))
    rule_results = collect_by_doc_id(queries.rule_verdicts(spark, data_dir))
    clean_kept = [
        kept_by_doc_id[n]
        for n, row in rule_results.items()
        if row["kept"] and n not in labels
    ]
    low_quality_kept = [
        kept_by_doc_id[n] for n, row in labels.items() if row["quality"] == 0
    ]
    assert kept_by_doc_id.keys() == rule_results.keys()
    assert sum(clean_kept) >= 0.99 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
