"""Hot key detection and join strategies for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = "spark.ordermart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 2_000
MAX_SALTS = 1_024
# About 100 MB as a hash table of business keys.
MAX_BROADCAST_KEYS = 1_000_000
# Lower limit for keys that are rebroadcast by many actions in one job, some concurrently.
MAX_REBROADCAST_KEYS = 250_000
# Expected number of sampled rows for a key at the hot key threshold; sets the sample fraction.
_SIGHTINGS = 100
# Maximum number of 64-bit words in a Bloom filter, about 10 MB when broadcast.
FILTER_WORDS = 1 << 18
# This many wide rows can be joined and sorted in a few hundred MB.
ROWS_PER_TASK = 400_000
_FEW_ROWS = 1_000


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if sampling estimates it has at least `spark.ordermart.hotKeyRows` rows. Only the
    hashes of the top `MAX_HOT_KEYS` keys are collected; each remaining key accounts for less than
    1 / `MAX_HOT_KEYS` of the rows and is treated as a normal key. The predicate only affects
    partitioning, never results.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _SIGHTINGS)
    fingerprint = F.xxhash64(*key)
    hot_keys = (
        rows.select(fingerprint.alias("fingerprint"))
        .sample(sample_threshold / threshold, seed=0)
        .groupBy("fingerprint")
        .count()
        .where(f"count >= {sample_threshold}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return fingerprint.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    judge_by: DataFrame | None = None,
    gather_by: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a dimension that has one row per key, salting the hot keys.

    Adaptive query execution cannot split a skewed join when the other side is a direct aggregation
    on the join key, as dimensions are. Instead, hot keys are salted with a hash of `spread_by`, a
    high-cardinality column, and their dimension rows are replicated for each salt. The key columns
    must have the same types on both sides. If `rows` is expensive to compute, pass `judge_by`, a
    DataFrame with the same keys, to use for hot key detection.

    `gather_by` is a low-cardinality integer derived from the key, such as its month. Rows with the
    same value are colocated in a few partitions, which avoids a shuffle before writing. If it is
    omitted, `tasks` can set the partition count for the join and downstream steps.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if gather_by is None:
            if tasks:
                left, right = left.repartition(tasks, *on), right.repartition(
                    tasks, *on
                )
            return left.join(right, on, how)
        num_partitions, partition_id = _assign_group_partitions(rows, gather_by, on)
        left, right = (
            df.withColumn("_task", partition_id).repartitionById(
                num_partitions, "_task"
            )
            for df in (left, right)
        )
        return left.join(right.hint("shuffle_hash"), [*on, "_task"], how).drop("_task")

    is_hot = build_hot_key_predicate(rows if judge_by is None else judge_by, key)
    if is_hot is None:
        return join(rows, dimension, list(key))
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, min(4 * shuffle_partitions, MAX_SALTS)).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated, [*key, "_salt"]).drop("_salt")


def broadcast_if_few(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `keys` if `row_count` is within the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def broadcast_by_row_count(keys: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join based on row count, regardless of compressed size."""
    return keys.hint(
        "broadcast" if row_count <= MAX_REBROADCAST_KEYS else "shuffle_hash"
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows that may match `keys`, or with 'left_anti', rows that definitely do not.

    Uses a bounded-size Bloom filter to avoid shuffling `rows`. The false positive rate grows with
    the number of keys, so an exact join must follow.
    """
    dtypes = dict(rows.dtypes)
    key_sql = ", ".join(
        f"try_cast(`{name}` AS {dtypes[name]})" for name in keys.columns
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({key_sql}), {shift}) & 63))"
        for shift in (40, 50)
    )
    word_index = F.expr(f"pmod(xxhash64({key_sql}), {FILTER_WORDS})")
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), may_match, how)


def anti_join_keys(df: DataFrame, keys: DataFrame, row_count: int) -> DataFrame:
    """Anti-join `df` to `keys`, which has `row_count` rows. Only possible matches are shuffled."""
    hinted_keys = broadcast_by_row_count(keys, row_count)
    if row_count <= MAX_REBROADCAST_KEYS:
        return df.join(hinted_keys, keys.columns, "left_anti")
    leading_keys = keys.select(keys.columns[0])
    false_positives = bloom_prefilter(df, leading_keys).join(
        hinted_keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(bloom_prefilter(df, leading_keys, "left_anti"))


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count needed to stay within `ROWS_PER_TASK`, at least one task per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / ROWS_PER_TASK))


def repartition_if_small(df: DataFrame, spread_by: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, unless `df` has more partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, spread_by) if df.rdd.getNumPartitions() <= cores else df
    )


def _assign_group_partitions(
    rows: DataFrame, group: Column, key: Sequence[str]
) -> tuple[int, Column]:
    """Return the partition count and ID column. Pack small groups; split large ones by `key`."""
    group_sizes = sorted(rows.groupBy(group).count().collect()) or [(0, 1)]
    rows_per_core = (
        sum(size for _, size in group_sizes)
        // rows.sparkSession.sparkContext.defaultParallelism
    )
    target_size = min(max(rows_per_core, _FEW_ROWS), ROWS_PER_TASK)
    map_entries, row_offset = [], 0
    for value, size in group_sizes:
        map_entries.append(
            f"{value}, array({row_offset // target_size}, {math.ceil(size / target_size)})"
        )
        row_offset += size
    span = F.try_element_at(F.expr(f"map({', '.join(map_entries)})"), group)
    return row_offset // target_size + 1, F.zeroifnull(
        span[0] + F.pmod(F.hash(*key), span[1])
    )
