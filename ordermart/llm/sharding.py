"""Size-balanced sharding by range partitioning with sampled splitters.

Records are ordered by key, and splitters are the quantiles of a size-weighted sample of the keys.
Exact statistics are computed for each range, and oversized ranges are resampled and split again.
Consecutive ranges are then grouped into shards. The splitter search uses only keys and sizes.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import scratch_tables, get_shuffle_partitions, uniform
from ordermart.session import configure

SAMPLES_PER_SPLITTER = 8

# Limit the splitters per pass to bound the sample collected to the driver.
SPLITTERS_PER_PASS = 50_000

# Ranges with at most this many rows fit in one task, regardless of their share of the data.
SMALL_RANGE_ROWS = 200

# A (key, tie-breaker) pair. Infinite tie-breakers split before or after all records with that key.
Splitter = tuple[int, float]


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one for the separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are consecutive per shard, in key order.

    `key` is an integer column that defaults to a hash of the text; `size` defaults to
    `record_size`. Shard sizes deviate from the mean by at most `tolerance` times the mean or the
    size of the largest record, whichever is greater. Records with the same key stay in one shard
    unless their combined size exceeds that tolerance, in which case they may be split by `doc_id`.

    Every row is returned exactly once. Null keys sort first, and sizes that are null or below 1
    count as 1. Rows with the same key and ID get adjacent slots. Some shards are empty if there are
    fewer records than shards. Existing `shard` and `slot` columns are replaced; others are kept.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = configure(df.sparkSession)
    key = F.xxhash64("text") if key is None else key
    size = record_size() if size is None else size
    keyed_df = df.select(
        F.coalesce(key.cast("long"), F.lit(-(2**63))).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct("*").alias("record"),
    )
    with scratch_tables(spark) as materialize:
        splitters, range_stats = _find_splitters(
            materialize(keyed_df.drop("record")), n_shards, tolerance
        )
    assignments_df = spark.createDataFrame(
        _assign_ranges_to_shards(range_stats, n_shards),
        "range int, shard int, first long",
    )
    position = F.row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
    # Safe to broadcast: one row per range, which scales with shards and tasks rather than records.
    sharded_df = (
        keyed_df.withColumn("range", _range_index(splitters))
        .withColumn("position", position)
        .join(F.broadcast(assignments_df), "range")
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *(F.col("record")[name].alias(name) for name in passthrough_columns),
        "shard",
        (F.col("first") + F.col("position") - 1).alias("slot"),
    )


def write_shards(docs_df: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet files under `path/shard=N`, each sorted by slot. `path` must not exist."""
    sharded_df = assign_shards(docs_df, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys_df: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[Splitter], list[Row]]:
    """Split ranges until none is oversized; return the splitters and per-range statistics."""
    splitters: list[Splitter] = []
    sort_key = F.struct("key", "tie")
    while True:
        ranged_df = keys_df.withColumn("range", _range_index(splitters))
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
        )
        range_stats = sorted(stats_df.collect())
        split_counts = _find_oversized_ranges(
            range_stats,
            n_shards,
            tolerance,
            get_shuffle_partitions(keys_df.sparkSession),
        )
        if not split_counts:
            return splitters, range_stats
        samples = _sample_ranges(ranged_df, split_counts, seed=len(splitters))
        new_splitters = [
            _choose_range_splitters(stats, samples[stats.range], count)
            for stats, count in split_counts.items()
        ]
        splitters = sorted(set(splitters).union(*new_splitters))


def _find_oversized_ranges(
    range_stats: list[Row], n_shards: int, tolerance: float, n_tasks: int
) -> dict[Row, int]:
    """Return split counts for ranges too large for one task or too coarse at a shard boundary."""
    total_size = sum(stats.size for stats in range_stats)
    total_rows = sum(stats.rows for stats in range_stats)
    oversized = {}
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        load_factor = 0.0
        if stats.rows > SMALL_RANGE_ROWS:
            load_factor = n_tasks * max(
                stats.size / total_size, stats.rows / total_rows
            )
        if (end - stats.size) * n_shards // total_size != (
            end * n_shards - 1
        ) // total_size:
            load_factor = max(
                load_factor, stats.size * n_shards / (total_size * tolerance)
            )
        if load_factor > 1 and stats.low != stats.high:
            oversized[stats] = load_factor
    max_splits = max(2, SPLITTERS_PER_PASS // max(len(oversized), 1))
    return {
        stats: min(math.ceil(2 * load_factor), max_splits)
        for stats, load_factor in oversized.items()
    }


def _sample_ranges(
    ranged_df: DataFrame, split_counts: dict[Row, int], seed: int
) -> dict[int, list[Row]]:
    """Sample records from the given ranges with probability proportional to record size."""
    intervals = [
        (stats.range, stats.size / (n * SAMPLES_PER_SPLITTER))
        for stats, n in split_counts.items()
    ]
    intervals_df = F.broadcast(
        ranged_df.sparkSession.createDataFrame(intervals, "range int, step double")
    )
    sampled_df = (
        ranged_df.join(intervals_df, "range")
        .where(uniform("key", "tie", F.lit(seed)) * F.col("step") < F.col("size"))
        .select("key", "tie", F.greatest("size", "step").alias("weight"), "range")
    )
    samples = defaultdict(list)
    for record in sorted(sampled_df.collect()):
        samples[record.range].append(record)
    return samples


def _choose_range_splitters(
    stats: Row, sample: list[Row], n_splits: int
) -> set[Splitter]:
    """Choose splitters for a range. Splitting at its maximum ensures progress on a poor sample."""
    quantiles = []
    if sample:
        cumulative_weights = np.cumsum([record.weight for record in sample])
        indices = np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, n_splits) / n_splits,
        )
        quantiles = [sample[index] for index in indices]
    if stats.low.key == stats.high.key:
        return {(record.key, record.tie) for record in [*quantiles, stats.high]}
    key_counts = Counter(record.key for record in quantiles)
    lower_bounds = {(key, -math.inf) for key in [*key_counts, stats.high.key]}
    return lower_bounds | {
        (key, math.inf) for key, count in key_counts.items() if count > 1
    }


def _assign_ranges_to_shards(
    range_stats: list[Row], n_shards: int
) -> list[tuple[int, int, int]]:
    """Assign each range to the shard containing its midpoint, as (range, shard, first slot)."""
    total_size = sum(stats.size for stats in range_stats)
    rows_per_shard, assignments = Counter(), []
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        shard = (2 * end - stats.size) * n_shards // (2 * total_size)
        assignments.append((stats.range, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += stats.rows
    return assignments


def _range_index(splitters: list[Splitter]) -> Column:
    @F.pandas_udf("int")
    def find_range(keys: pd.Series, tie_breakers: pd.Series) -> pd.Series:
        sort_keys = zip(keys.tolist(), tie_breakers.tolist())
        return pd.Series(
            [bisect_right(splitters, sort_key) for sort_key in sort_keys], dtype="int32"
        )

    # `coalesce` marks the result as non-nullable, so a join does not evaluate the UDF twice.
    return F.coalesce(find_range("key", "tie"), F.lit(0))
