import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import (
    context_mixing,
    context_table,
    lm_scoring,
    queries,
    queries_sql,
)
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    collect_records,
    run_sql,
    with_conflicting_columns,
)
from tests.support import collect_tuples

TRAINING_TEXTS = [TextGenerator(seed).text(10).lower() for seed in range(200)]


@pytest.fixture(scope="module")
def table():
    return context_mixing.build_logit_table(
        context_mixing.count_contexts(pa.array(TRAINING_TEXTS))
    )


@pytest.fixture(scope="module")
def model(table):
    held_out_texts = pa.array(
        [TextGenerator(seed).text(10).lower() for seed in range(200, 260)]
    )
    return table.look_up, context_mixing.fit_mixer_on_texts(
        held_out_texts, table.look_up
    )


def bits(model, *texts):
    return context_mixing.compute_code_lengths(pa.array(texts), *model)


@pytest.mark.parametrize("length", [0, 5, 128, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = (TextGenerator(300).text(5).lower() * 5).encode()[:length]
    (look_up, mixer), total = model, 0.0
    continuations = pa.array([prefix + bytes([b]) for b in range(256)])
    for rows, steps in context_mixing._iter_lane_groups(continuations, look_up):
        steps, code_lengths = list(steps), []
        for n_bytes in (length, length + 1):
            scorer, offsets = context_mixing._AdaptiveScorer(
                len(rows), mixer
            ), np.arange(128)
            code_lengths.append(
                sum(
                    scorer.read(
                        step._replace(
                            inside=step.inside & (offsets + 128 * n < n_bytes)
                        )
                    )
                    for n, step in enumerate(steps)
                )
            )
        total += np.exp2(code_lengths[0] - code_lengths[1]).sum()
    assert total == pytest.approx(1, abs=1e-3)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [TextGenerator(seed).text(seed % 30) for seed in range(300, 400)]
    assert bits(model, *texts) == pytest.approx(
        [bits(model, text)[0] for text in texts], rel=1e-6
    )


def test_model_favors_training_language_and_adapts_online(model):
    known = TextGenerator(300).text(20).lower()
    foreign = TextGenerator(300, "yo").text(20).lower()
    known_bits, foreign_bits, repeated_bits = bits(model, known, foreign, foreign * 20)
    assert known_bits / len(known) < 2.5 and foreign_bits / len(foreign) > 4
    assert repeated_bits < 0.8 * 20 * foreign_bits


def test_logits_match_reference_counts_for_seen_and_unseen_contexts(table):
    def iter_byte_contexts(text):
        data = bytes(7) + text.encode() + bytes([context_mixing.END_BYTE])
        for pos in range(7, len(data)):
            word = data[pos - 7 : pos].replace(b"\0", b" ").split(b" ")[-1]
            contexts = [
                data[pos - order : pos] for order in context_mixing.CONTEXT_ORDERS
            ] + [word]
            yield list(enumerate(contexts)), f"{data[pos]:08b}"

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        entry for text in TRAINING_TEXTS for entry in iter_byte_contexts(text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def logit(context, prefix):
        matches, total = (
            sum(
                count
                for byte, count in context_counts[context].items()
                if byte.startswith(start)
            )
            for start in (prefix, prefix[:-1])
        )
        prior = context_mixing.PRIOR_COUNT
        return (
            math.log((matches + prior) / (total - matches + prior))
            / context_mixing.LOGIT_UNIT
        )

    text = "kalomi ne rusate. kalomiq vovovo zyxwvu é brehiz ka"
    [(_, [step])] = context_mixing._iter_lane_groups(pa.array([text]), table.look_up)
    for actual, (contexts, byte) in zip(step.logits[0], iter_byte_contexts(text)):
        expected = [
            logit(context, byte[: bit + 1]) for context in contexts for bit in range(8)
        ]
        assert (
            actual[:-1].view(np.int8).tolist()
            == np.rint(expected).clip(-127, 127).tolist()
        )


@pytest.mark.parametrize("common_keys", [0, 500])
def test_sharded_counts_and_scores_match_single_pass(
    spark, table, monkeypatch, common_keys
):
    overrides = {"FAN_IN": 2, "SLICES": 2, "MIN_SHARDS": 1, "KEYS_PER_SHARD": 2_000}
    overrides |= {
        "BLOCK_BYTES": 8_000,
        "BLOCKS_PER_REPLICA": 2,
        "COMMON_KEYS": common_keys,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(context_table, name, value)
    fitted = lm_scoring.fit_mixing_model(
        documents(spark, [text.upper() for text in TRAINING_TEXTS])
    )
    assert np.array_equal(context_table._merge_logit_rows(fitted.table.shards), table)
    assert fitted.table.n_shards >= len(table.keys) / 2_000 > 1
    assert len(fitted.table.common.keys) <= common_keys

    texts = [
        TextGenerator(seed, lang).text(5).lower()
        for seed in range(300, 320)
        for lang in ("xa", "yo")
    ]
    actual = collect_tuples(
        lm_scoring.score_with_mixing_model(documents(spark, texts), fitted),
        "doc_id",
        "score",
    )
    expected = bits((table.look_up, fitted.mixer), *texts) * -math.log10(2)
    assert [score for _, score in sorted(actual)] == pytest.approx(expected, rel=1e-6)


def test_scores_edge_case_rows(spark):
    model = lm_scoring.fit_mixing_model(documents(spark, TRAINING_TEXTS))
    rows = [(1, None), (2, ""), (3, "Ka lo"), (4, "ka LO"), (4, "ka LO")]
    rows += [(None, "mi"), (None, "é\0")]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, "ka " * 200_000)]))
    baseline = lm_scoring.score_with_unigrams(
        docs, documents(spark, ["ka ka mi", None])
    )
    joined = collect_records(
        lm_scoring.score_with_mixing_model(docs, model).join(baseline, "row_id")
    )
    by_doc_id = {row["doc_id"]: row for row in joined}
    assert len(joined) == 7 and all(-math.inf < row["score"] < 0 for row in joined)
    assert by_doc_id[1]["score"] == pytest.approx(by_doc_id[2]["score"])
    assert by_doc_id[4]["score"] == pytest.approx(2 * by_doc_id[3]["score"])
    assert [by_doc_id[3][name] for name in ("n_tokens", "n_known", "train_tokens")] == [
        3,
        2,
        5,
    ]
    assert by_doc_id[3]["base_score"] == pytest.approx(
        math.log10(2.5 / 7 * 0.5 / 7 * 2.5 / 7)
    )
    assert by_doc_id[5]["n_known"] == 200_001


def test_empty_training_set_gives_finite_scores_and_empty_input_gives_no_rows(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["two words"])
    model = lm_scoring.fit_mixing_model(empty_df)
    assert collect_tuples(
        lm_scoring.score_with_mixing_model(docs, model), "bits_per_byte"
    ) == [(pytest.approx(8),)]
    assert collect_tuples(lm_scoring.score_with_unigrams(docs, empty_df)) == [
        (0, 3, 0, 0, 0.0)
    ]
    assert lm_scoring.score_with_mixing_model(empty_df, model).isEmpty()
    assert lm_scoring.score_with_unigrams(empty_df, docs).isEmpty()


def test_query_matches_sql_and_generalises_to_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    training = pa.table(
        {"doc_id": [n for n in actual if zlib.crc32(b"%d" % n) % 5 != 1]}
    )
    for row in run_sql(
        data_dir, queries_sql.UNIGRAM_SCORES, training=training
    ).to_pylist():
        assert {name: actual[row["doc_id"]][name] for name in row} == pytest.approx(
            row, rel=1e-9
        )
    held_out = [row["bits_per_byte"] for row in actual.values() if row["held_out"]]
    assert len(held_out) == len(actual) - len(training) and np.median(held_out) < 2.4


def test_mixer_trains_on_all_texts_regardless_of_length_or_partition(spark):
    all_texts = [*TRAINING_TEXTS, TextGenerator(400).text(600).lower()]
    leave_one_out_table = context_mixing.build_logit_table(
        context_mixing.count_contexts(pa.array(all_texts)), 1
    )
    all_texts_mixer, short_texts_mixer = (
        context_mixing.fit_mixer_on_texts(pa.array(texts), leave_one_out_table.look_up)
        for texts in (all_texts, TRAINING_TEXTS)
    )
    fitted = lm_scoring.fit_mixing_model(
        documents(spark, all_texts).repartition(3)
    ).mixer
    assert len(all_texts[-1]) > 16_000
    assert fitted.weights == pytest.approx(all_texts_mixer.weights, abs=1e-4)
    assert fitted.weights != pytest.approx(short_texts_mixer.weights, abs=1e-3)


def test_fitting_reads_each_training_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    training_df = documents(spark, TRAINING_TEXTS)
    lm_scoring.fit_mixing_model(training_df.mapInArrow(count_rows, training_df.schema))
    assert rows_read.value == len(TRAINING_TEXTS)


def test_newton_stats_from_merged_cases_match_per_byte_computation(table):
    texts = [
        *TRAINING_TEXTS[:20],
        TRAINING_TEXTS[0] * 5,
        "",
        "é" + "\0" * 300,
        TextGenerator(300, "yo").text(30),
    ]
    expected = np.zeros(context_mixing.NEWTON_STATS_SHAPE)
    for _, steps in context_mixing._iter_lane_groups(pa.array(texts), table.look_up):
        for step in steps:
            logits = step.logits[step.inside].view(np.int8) * context_mixing.LOGIT_UNIT
            inputs = logits.reshape(-1, context_mixing.N_PREDICTORS, 8).mT
            error = 1 / (1 + np.exp(0.3 * inputs.sum(axis=-1, keepdims=True)))
            factors = np.concatenate([inputs * error * (1 - error), error], axis=-1)
            np.add.at(
                expected,
                step.gates[step.inside],
                inputs[..., None] * factors[..., None, :],
            )

    partial_cases = [
        context_mixing.count_cases(pa.array(texts[start::2])) for start in (0, 1)
    ]
    cases = context_mixing.merge_cases(partial_cases)
    assert (
        len(cases.grams)
        < cases.times.sum()
        == sum(len(text.encode()) + 1 for text in texts)
    )
    actual = context_mixing.compute_newton_stats(cases, table.look_up)
    assert actual == pytest.approx(expected, rel=1e-5, abs=1e-3)


def test_gram_cache_reduces_lookups_without_changing_scores(table, model):
    cases = context_mixing.merge_cases(
        [context_mixing.count_cases(pa.array(TRAINING_TEXTS))]
    )
    partial_table = context_mixing.Logits(
        *(np.delete(column, np.s_[::100]) for column in table)
    )
    gram_cache = context_mixing.build_gram_cache(
        *context_mixing.most_frequent_grams(cases, 20_000), partial_table
    )
    texts = pa.array(
        [*TRAINING_TEXTS[:50], "", "\0" * 20, TextGenerator(300, "yo").text(3)]
    )
    requested_keys = []

    def look_up(keys):
        requested_keys.append(keys)
        return table.look_up(keys)

    uncached_bits = context_mixing.compute_code_lengths(texts, look_up, model[1])
    assert np.array_equal(
        context_mixing.compute_code_lengths(texts, look_up, model[1], gram_cache),
        uncached_bits,
    )
    expected_keys = context_mixing.get_lookup_keys(
        context_mixing.get_lookup_grams(texts, gram_cache)
    )
    assert (
        np.array_equal(requested_keys[1], expected_keys)
        and len(expected_keys) < len(requested_keys[0]) / 2
    )
