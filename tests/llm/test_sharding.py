import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_tuples


def size(text):
    return len((text or "").encode()) + 1


def collect_shards(sharded_df):
    """Collect rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(
        collect_records(sharded_df), key=lambda row: (row["shard"], row["slot"])
    ):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_splits_hot_keys_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(1)
    rare_texts = [f"{n} é" + "x" * rng.randrange(200) for n in range(3000)]
    texts = rare_texts * 2 + ["copy " * 20] * 4000 + [None] * 2000
    shards = collect_shards(assign_shards(documents(spark, texts), 8))
    sizes = [sum(size(row["text"]) for row in rows) for rows in shards.values()]
    assert sizes == pytest.approx([sum(map(size, texts)) / 8] * 8, rel=0.005)
    shards_by_text = defaultdict(set)
    for shard, rows in shards.items():
        for row in rows:
            shards_by_text[row["text"]].add(shard)
    assert len(shards_by_text["copy " * 20]) >= 3 and all(
        len(shards_by_text[text]) == 1 for text in rare_texts
    )


def test_shards_are_range_partitioned_by_key(spark):
    sharded_df = assign_shards(
        documents(spark, ["text"] * 600), 3, key=-F.col("doc_id")
    )
    ordered_ids = [
        row["doc_id"] for rows in collect_shards(sharded_df).values() for row in rows
    ]
    assert ordered_ids == list(range(599, -1, -1))


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "same")] * 300 + [
        (None, None),
        (None, ""),
        (2, "long " * 400_000),
        (1, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, 4)
    assert set(collect_shards(sharded_df)) <= {0, 1, 2, 3}
    passthrough_columns = [
        name for name in docs.columns if name not in ("shard", "slot")
    ]
    assert sort_rows(collect_tuples(sharded_df, *passthrough_columns)) == sort_rows(
        collect_tuples(docs, *passthrough_columns)
    )


def test_empty_input_produces_no_shards(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 8)) == []


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {n}" for n in range(90)]), str(tmp_path / "out"), 3
    )
    assert list(collect_shards(spark.read.parquet(str(tmp_path / "out")))) == [0, 1, 2]


def test_manifest_covers_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_by_doc_id(queries.read_table(spark, data_dir, "documents"))
    shards = collect_shards(queries.balanced_shards(spark, data_dir))
    actual = {
        r["doc_id"]: (r["size"], r["text_crc32"])
        for rows in shards.values()
        for r in rows
    }
    assert actual == {
        n: (size(d["text"]), zlib.crc32(d["text"].encode())) for n, d in docs.items()
    }
    sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
