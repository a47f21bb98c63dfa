import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import blocks, count_join
from ordermart.llm.frames import scratch_tables, anti_join_ids
from ordermart.llm.key_filter import build_filter, may_contain
from ordermart.session import get_shared_dir
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import list_data_files, frame, collect_tuples


def test_text_blocks_preserve_row_boundaries_and_order():
    texts = ["", "a" * 5000, "b", "c" * 300, "", "d" * 900, "e"]
    batches = [
        pa.record_batch({"text": texts[:3]}),
        pa.record_batch({"text": texts[3:]}),
    ]
    actual = [
        block["text"].to_pylist() for block in blocks.iter_text_blocks(batches, 1000)
    ]
    assert actual == [texts[:2], texts[2:6], texts[6:]]


def test_words_split_on_ascii_whitespace_only():
    words = blocks.split_words(pa.array([" a\x0bb\x0cc\xa0d\x1fe ", "", "\r\n", "a"]))
    assert words.distinct.take(words.codes).to_pylist() == [
        "a",
        "b",
        "c\xa0d\x1fe",
        "a",
    ]
    assert words.rows.tolist() == [0, 0, 0, 3]


def test_extend_hash_matches_spark_xxhash64(spark):
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 20))
    first, second = values.view(np.uint64)
    expected = blocks.extend_hash(blocks.extend_hash(blocks.HASH_SEED, first), second)
    df = frame(spark, "a LONG, b LONG", values.T.tolist()).select(
        F.xxhash64(F.array("a", "b"))
    )
    assert [key for (key,) in collect_tuples(df)] == expected.view(np.int64).tolist()


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    present, absent = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, (2, 5000))
    bitmap = build_filter(
        spark.createDataFrame(pa.table({"key": present})), len(present)
    ).value
    assert may_contain(bitmap, present.view(np.uint64)).all()
    assert may_contain(bitmap, absent.view(np.uint64)).mean() < 0.01


def test_sharded_join_with_replicas_matches_local_lookup(spark, monkeypatch):
    monkeypatch.setattr(count_join, "KEYS_PER_SHARD", 10)
    monkeypatch.setattr(count_join, "TEXT_BYTES_PER_TASK", 100)
    monkeypatch.setattr(count_join, "BLOCK_BYTES", 2000)
    rng = random.Random(3)
    docs = {
        rng.getrandbits(64) - 2**63: [f"w{rng.randrange(300)}" for _ in range(size)]
        for size in [0, 1, 700, *range(40)]
    }
    entries = [(f"w{n % 200}", rng.uniform(-9, 9)) for n in range(220)]
    keys = blocks.hash_strings(pa.array([word for word, _ in entries])).view(np.int64)
    weights_df = spark.createDataFrame(
        pa.table({"key": keys, "weight": [w for _, w in entries]})
    )
    split_words = blocks.split_words

    def extract_keys(texts):
        words = split_words(texts)
        return np.bincount(words.rows, minlength=len(texts)), words.rows, words.hashes()

    docs_df = frame(
        spark, "row_id LONG, text STRING", [(n, " ".join(w)) for n, w in docs.items()]
    )
    actual = collect_tuples(
        count_join.sum_weights(docs_df, weights_df, extract_keys, text_bytes=4000)
    )
    weights = Counter()
    for word, weight in entries:
        weights[word] += weight
    assert {row[0]: row[1:] for row in actual} == {
        row_id: (
            len(words),
            sum(word in weights for word in words),
            pytest.approx(sum(weights[word] for word in words)),
        )
        for row_id, words in docs.items()
    }


def test_scratch_tables_are_removed_after_use(spark):
    files_before = list_data_files(get_shared_dir(spark).removeprefix("file:"))
    with scratch_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5 and materialize(
            spark.range(0)
        ).columns == ["id"]
    assert list_data_files(get_shared_dir(spark).removeprefix("file:")) == files_before


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_anti_join_ids_preserves_unmatched_rows_and_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("ordermart.operators.skew.MAX_BROADCAST_KEYS", broadcast_limit)
    docs_df = with_conflicting_columns(documents(spark, ["a", "b", (None, "c")]))
    result_df = anti_join_ids(docs_df, spark.range(1), F.col("doc_id"))
    assert result_df.columns == docs_df.columns and sorted(
        collect_tuples(result_df, "text")
    ) == [("b",), ("c",)]
