"""Exact context counts for a corpus, stored in a table whose shard count scales with the data.

Each shard is one row of compressed arrays holding all keys for its contexts. For scoring, each text
block sends lookup requests for its distinct keys to the shards and is joined with the responses.
The most frequent keys and grams are broadcast to skip these requests, which does not affect results.

Training scans the texts once to count cases, i.e. (gram, match outcome) pairs. Context counts and
the mixer's Newton statistics are both derived from the aggregated cases, so that work is done once
per case rather than once per byte.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import context_mixing
from ordermart.llm.blocks import PRIME_1, release_memory, run_starts, iter_text_blocks
from ordermart.llm.context_mixing import (
    CaseCounts,
    Counts,
    Logits,
    LogitLookup,
    Mixer,
    GramCache,
)
from ordermart.llm.count_join import pack_integers, unpack_integers
from ordermart.llm.frames import Materializer
from ordermart.session import materialize

BLOCK_BYTES = 8 << 20
MIN_SHARDS = 16
KEYS_PER_SHARD = 1_000_000
COMMON_KEYS = 1 << 20
COMMON_GRAMS = 750_000

# Counts are aggregated in two stages. The first merges each of SLICES hash partitions of the cases
# across up to FAN_IN input tasks, so no single task aggregates everything.
SLICES = 64
FAN_IN = 512

# Each shard gets one replica per this many text blocks.
BLOCKS_PER_REPLICA = 512

# A packed case stores its match outcome in the low bits, below its count.
OUTCOME_BITS = context_mixing.N_OUTCOMES.bit_length()

COUNTS_SCHEMA = "shard long, n_keys long, keys binary, values binary"


class ShardedCounts(NamedTuple):
    """Packed context counts, one row per non-empty shard, plus serialized blocks of `cases`."""

    shards: DataFrame
    n_shards: int
    cases: DataFrame


class ContextTable(NamedTuple):
    """Packed logits, one row per non-empty shard, plus a local copy for the most frequent keys."""

    shards: DataFrame
    n_shards: int
    common: Logits


def count(rows: DataFrame, materializer: Materializer) -> ShardedCounts:
    """Count how often each byte follows each context in the `text` column."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield _partition_cases(
                context_mixing.count_cases(pc.ascii_lower(block["text"]))
            )

    def aggregate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for row in _iter_rows(batches):
            buffer.append(_unpack_cases(row))
            n_buffered += row["n_keys"]
            if n_buffered > 2 * KEYS_PER_SHARD:
                buffer = [context_mixing.merge_cases(buffer)]
                n_buffered = len(buffer[0].grams)
                if n_buffered > KEYS_PER_SHARD:
                    yield from _iter_partial_counts(buffer.pop())
                    n_buffered = 0
        if buffer:
            yield from _iter_partial_counts(context_mixing.merge_cases(buffer))

    task_group = F.floor(F.spark_partition_id() / FAN_IN)
    slices_df = rows.mapInArrow(count_blocks, COUNTS_SCHEMA).withColumn(
        "group", task_group
    )
    schema = f"{COUNTS_SCHEMA}, content binary"
    partial_counts_df = materializer(
        slices_df.groupBy("shard", "group").applyInArrow(aggregate_slice, schema)
    )
    n_keys = partial_counts_df.agg(F.sum("n_keys")).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(n_keys / KEYS_PER_SHARD))

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield _shard_counts(Counts(*_unpack_row(row)), n_shards)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Counts(*_unpack_row(row)) for row in _iter_rows(batches)]
        if parts:
            yield _shard_counts(context_mixing.merge_counts(parts), n_shards)

    partitioned_df = partial_counts_df.drop("content").mapInArrow(
        split_by_shard, COUNTS_SCHEMA
    )
    partitioned_df = partitioned_df.repartitionById(
        n_shards, F.col("shard").cast("int")
    )
    shards_df = materializer(partitioned_df.mapInArrow(aggregate_shard, COUNTS_SCHEMA))
    return ShardedCounts(shards_df, n_shards, partial_counts_df.select("content"))


def logit_table(counts: ShardedCounts, left_out: int = 0) -> ContextTable:
    """Build the logit table for all counted keys. It outlives the counts' scratch tables."""
    n_common = COMMON_KEYS // counts.n_shards

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            shard_counts = Counts(*_unpack_row(row))
            keys, logits = context_mixing.build_logit_table(shard_counts, left_out)
            output_rows = [_pack_row(row["shard"], keys, logits) | {"common": False}]
            if n_common:
                top_idx = np.sort(np.argsort(shard_counts.times)[-n_common:])
                output_rows.append(
                    _pack_row(row["shard"], keys[top_idx], logits[top_idx])
                    | {"common": True}
                )
            yield pa.RecordBatch.from_pylist(output_rows)

    logits_df = materialize(
        counts.shards.mapInArrow(compute_logits, f"{COUNTS_SCHEMA}, common boolean")
    )
    common_logits = _merge_logit_rows(logits_df.where("common"))
    return ContextTable(logits_df.where("NOT common"), counts.n_shards, common_logits)


def cache_frequent_grams(
    counts: ShardedCounts, table: ContextTable, materializer: Materializer
) -> GramCache:
    """Cache up to `COMMON_GRAMS` frequent grams to avoid recomputing their rows in every block."""
    grams_per_block = COMMON_GRAMS // max(counts.cases.count(), 1)

    def select_top_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            top_grams = context_mixing.most_frequent_grams(
                _unpack_block_cases(_deserialize_block(row["content"])), grams_per_block
            )
            yield pa.RecordBatch.from_pylist([_pack_row(0, *top_grams)])

    if not grams_per_block:
        return context_mixing.EMPTY_GRAM_CACHE
    grams, gram_counts = _merge_logit_rows(
        materializer(counts.cases.mapInArrow(select_top_grams, COUNTS_SCHEMA))
    )
    return context_mixing.build_gram_cache(grams, gram_counts, table.common)


def fit_mixer(
    counts: ShardedCounts, table: ContextTable, materializer: Materializer
) -> Mixer:
    """Fit the initial mixer state on the case counts of the whole corpus."""

    def get_grams(block: pa.RecordBatch) -> np.ndarray:
        return _unpack_block_cases(block).grams

    def compute_block_stats(
        block: pa.RecordBatch, lookup_fn: LogitLookup
    ) -> pa.RecordBatch:
        block_stats = context_mixing.compute_newton_stats(
            _unpack_block_cases(block), lookup_fn
        ).ravel()
        return pa.record_batch(
            {"cell": np.arange(len(block_stats)), "amount": block_stats}
        )

    stats_df = _map_blocks(
        counts.cases, table, get_grams, compute_block_stats, "cell long, amount double"
    )
    stats = np.zeros(context_mixing.NEWTON_STATS_SHAPE)
    for idx, value in materializer(
        stats_df.groupBy("cell").agg(F.sum("amount").alias("amount"))
    ).collect():
        stats.flat[idx] = value
    return context_mixing.fit_mixer_from_stats(stats)


def code_lengths(
    rows: DataFrame, table: ContextTable, mixer: Mixer, gram_cache: GramCache
) -> DataFrame:
    """Replace the `text` column with `bits`, the code length of the text and its end marker."""
    broadcast_cache = rows.sparkSession.sparkContext.broadcast(tuple(gram_cache))

    def get_grams(block: pa.RecordBatch) -> np.ndarray:
        return context_mixing.get_lookup_grams(
            block["text"], GramCache(*broadcast_cache.value)
        )

    def score_block(block: pa.RecordBatch, lookup_fn: LogitLookup) -> pa.RecordBatch:
        bits = context_mixing.compute_code_lengths(
            block["text"], lookup_fn, mixer, GramCache(*broadcast_cache.value)
        )
        return block.drop_columns("text").append_column("bits", pa.array(bits))

    blocks_df = rows.mapInArrow(_serialize_text_blocks, "content binary")
    schema = f"{rows.drop('text').schema.toDDL()}, bits double"
    return _map_blocks(blocks_df, table, get_grams, score_block, schema)


def _map_blocks(
    blocks_df: DataFrame,
    table: ContextTable,
    get_grams: Callable[[pa.RecordBatch], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, LogitLookup], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each deserialized block, with a logit lookup covering `get_grams(block)`."""
    broadcast_logits = blocks_df.sparkSession.sparkContext.broadcast(table.common)
    n_shards = table.n_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys = context_mixing.get_lookup_keys(
                get_grams(_deserialize_block(row["content"]))
            )
            keys = keys[~broadcast_logits.value.find(keys)[0]]
            requests = [
                {"block": row["block"], "shard": shard, "keys": _pack_keys(keys[idx])}
                for shard, idx in _partition_by_shard(keys, n_shards)
            ]
            if requests:
                yield pa.RecordBatch.from_pylist(requests)

    def look_up_logits(responses: dict[int, bytes], keys: np.ndarray) -> np.ndarray:
        is_cached, logits = broadcast_logits.value.find(keys)
        misses = np.flatnonzero(~is_cached)
        for shard, idx in _partition_by_shard(keys[misses], n_shards):
            logits[misses[idx]] = unpack_integers(responses[shard])
        return logits

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_rows in groupby(_iter_rows(batches), itemgetter("block")):
            payloads = {row["shard"]: row["content"] for row in block_rows}
            yield map_fn(
                _deserialize_block(payloads.pop(None)),
                partial(look_up_logits, payloads),
            )

    # A response is valid only for the exact block that requested it, so materialize the blocks once.
    blocks_df = materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    n_blocks = max(blocks_df.count(), 1)
    n_replicas = math.ceil(n_blocks / BLOCKS_PER_REPLICA)
    requests_df = blocks_df.mapInArrow(
        build_requests, "block long, shard long, keys binary"
    )
    replica_col = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
        "replica"
    )
    return (
        table.shards.select("shard", "keys", "values", replica_col)
        .unionByName(
            requests_df.withColumn(
                "replica", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
            ),
            allowMissingColumns=True,
        )
        .repartitionById(
            n_shards * n_replicas,
            (F.col("shard") * n_replicas + F.col("replica")).cast("int"),
        )
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(_serve_shard_lookups, "block long, shard long, content binary")
        .unionByName(blocks_df, allowMissingColumns=True)
        .repartition(n_blocks, "block")
        .sortWithinPartitions("block")
        .mapInArrow(process_blocks, schema)
    )


def _serve_shard_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load this task's shard, then serve each block's lookup request."""
    for shard, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
        table = context_mixing.empty_logits()
        for row in shard_rows:
            if row["block"] is None:
                table = Logits(*_unpack_row(row))
            else:
                logits = pack_integers(table.look_up(_unpack_keys(row["keys"])))
                response = {"block": row["block"], "shard": shard, "content": logits}
                yield pa.RecordBatch.from_pylist([response])


def _serialize_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Lowercase the text and serialize each block of rows into one compressed value."""
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        block = block.drop_columns("text").append_column(
            "text", pc.ascii_lower(block["text"])
        )
        yield pa.record_batch({"content": [_serialize_block(block)]})


def _serialize_block(block: pa.RecordBatch) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(content: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content, options=options).read_next_batch()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
    release_memory()


def _partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition keys by their context alone, returning (shard, sorted key indices) pairs."""
    shard_ids = (((keys >> 8) * PRIME_1 >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _shard_counts(counts: Counts, n_shards: int) -> pa.RecordBatch:
    keys, key_counts = counts
    rows = [
        _pack_row(shard, keys[idx], key_counts[idx])
        for shard, idx in _partition_by_shard(keys, n_shards)
    ]
    return pa.RecordBatch.from_pylist(rows)


def _partition_cases(cases: CaseCounts) -> pa.RecordBatch:
    """Partition cases by each gram's last four bytes, so few keys appear in multiple slices."""
    slices = _partition_by_shard(cases.grams >> 24, SLICES)
    return pa.RecordBatch.from_pylist(
        [_pack_cases(shard, cases, idx) for shard, idx in slices]
    )


def _iter_partial_counts(cases: CaseCounts) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size rows, each holding a serialized chunk of cases and its context counts."""
    chunk_size = KEYS_PER_SHARD // 2
    for start in range(0, len(cases.grams), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts = context_mixing.context_counts(
            CaseCounts(*(column[chunk] for column in cases))
        )
        block = pa.RecordBatch.from_pylist([_pack_cases(0, cases, chunk)])
        yield pa.RecordBatch.from_pylist(
            [_pack_row(0, *counts) | {"content": _serialize_block(block)}]
        )


def _merge_logit_rows(rows: DataFrame) -> Logits:
    parts = [
        context_mixing.empty_logits(),
        *(_unpack_row(row.asDict()) for row in rows.collect()),
    ]
    keys, logits = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    return Logits(keys[order], logits[order])


def _pack_row(shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
    arrays = {"keys": _pack_keys(keys), "values": pack_integers(values)}
    return {"shard": shard, "n_keys": len(keys)} | arrays


def _unpack_row(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_keys(row["keys"]), unpack_integers(row["values"])


def _pack_cases(shard: int, cases: CaseCounts, idx: np.ndarray | slice) -> dict:
    return _pack_row(
        shard, cases.grams[idx], cases.times[idx] << OUTCOME_BITS | cases.outcomes[idx]
    )


def _unpack_cases(row: dict) -> CaseCounts:
    grams, values = _unpack_row(row)
    return CaseCounts(
        grams, values.astype(np.uint8) % (1 << OUTCOME_BITS), values >> OUTCOME_BITS
    )


def _unpack_block_cases(block: pa.RecordBatch) -> CaseCounts:
    [row] = block.to_pylist()
    return _unpack_cases(row)


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack_integers(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_integers(packed))
