"""Join each document's words or n-grams to a weight table of any size and sum per document.

The table is range-partitioned into shards by hashed key. Each block of documents sends one
compressed inverted list per shard: its distinct keys, each with the documents that contain it.
This costs about two bytes per occurrence, compared with twenty for a row. Shards are replicated in
proportion to the corpus size, so a hot key is never concentrated in a single task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.blocks import lengths_to_offsets, run_starts, iter_text_blocks
from ordermart.llm.key_filter import build_filter, may_contain

MIN_SHARDS = 16
KEYS_PER_SHARD = 2_000_000
TEXT_BYTES_PER_TASK = 256 << 20
BLOCK_BYTES = 8 << 20
TABLE_BLOCK_ROWS = 1 << 20

# Weights are summed as integer multiples of this unit (fixed point), so sums are order-independent.
WEIGHT_UNIT = 2.0**-30

# Message types, in the order a task reads them.
TABLE, SIZES, OCCURRENCES = range(3)
MESSAGE_SCHEMA = "task int, kind int, arrays array<binary>"

# Maps texts to (token count per text, row index per occurrence, unsigned key per occurrence).
OccurrenceExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sum_weights(
    docs: DataFrame, table: DataFrame, extractor: OccurrenceExtractor, text_bytes: int
) -> DataFrame:
    """Return `n_tokens`, the match count `n_found` and the total matched `weight` per `row_id`.

    `docs` has columns `row_id` and `text`, with about `text_bytes` of text in total. `table` must
    be materialized and have columns `key` and `weight`. Weights of duplicate keys are summed.
    """
    n_keys = table.count()
    n_shards = max(MIN_SHARDS, math.ceil(n_keys / KEYS_PER_SHARD))
    n_replicas = max(1, math.ceil(text_bytes / (n_shards * TEXT_BYTES_PER_TASK)))
    key_filter = build_filter(table, n_keys)

    def encode_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_row_blocks(batches):
            keys = block["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, units = keys[order], block["units"].to_numpy()[order]
            yield _build_message_batch(
                (
                    shard * n_replicas,
                    TABLE,
                    [_delta_encode(keys[span]), units[span].view(np.uint64)],
                )
                for shard, span in _partition_by_shard(keys, n_shards)
            )

    def encode_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Route by partition ID so that routing is deterministic across task retries.
        sizes_task = TaskContext.get().partitionId() % (n_shards * n_replicas)
        replica = sizes_task % n_replicas
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            ids = block["row_id"].to_numpy().view(np.uint64)
            sizes, rows, keys = _prefilter_occurrences(
                block, extractor, key_filter.value
            )
            yield _build_message_batch(
                [(sizes_task, SIZES, [_delta_encode(ids), sizes])]
            )
            yield _build_message_batch(
                (shard * n_replicas + replica, OCCURRENCES, arrays)
                for shard, arrays in _build_inverted_lists(ids, rows, keys, n_shards)
            )

    units = F.rint(F.col("weight") / WEIGHT_UNIT).cast("long").alias("units")
    replica_tasks = F.explode(F.sequence("task", F.col("task") + (n_replicas - 1)))
    return (
        table.select("key", units)
        .mapInArrow(encode_table, MESSAGE_SCHEMA)
        .withColumn("task", replica_tasks)
        .unionByName(docs.mapInArrow(encode_occurrences, MESSAGE_SCHEMA))
        .repartitionById(n_shards * n_replicas, "task")
        .sortWithinPartitions("task", "kind")
        .mapInArrow(
            _serve_shard_lookups, "row_id long, n_tokens long, n_found long, units long"
        )
        .groupBy("row_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_found").alias("n_found"),
            (F.sum(F.col("units").cast("decimal(20)")) * WEIGHT_UNIT).alias("weight"),
        )
    )


def _prefilter_occurrences(
    block: pa.RecordBatch, extractor: OccurrenceExtractor, bitmap: np.ndarray
) -> list[np.ndarray]:
    """Extract the occurrences that pass the key filter, in chunks to limit memory use."""
    results, row_offset = [], 0
    for chunk in iter_text_blocks([block], BLOCK_BYTES // 4):
        sizes, rows, keys = extractor(chunk["text"])
        mask = may_contain(bitmap, keys)
        results.append((sizes, rows[mask] + row_offset, keys[mask]))
        row_offset += len(chunk)
    return [np.concatenate(arrays) for arrays in zip(*results)]


def _build_inverted_lists(
    ids: np.ndarray, rows: np.ndarray, keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each shard's document IDs, distinct keys, key counts and posting lists."""
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    for shard, span in _partition_by_shard(keys, n_shards):
        starts = run_starts(keys[span])
        counts = np.diff(starts, append=span.stop - span.start)
        in_shard = np.bincount(rows[span], minlength=len(ids)) > 0
        postings = (np.cumsum(in_shard) - 1)[rows[span]]
        postings = np.sort(np.repeat(starts << 32, counts) | postings).astype(np.int32)
        deltas = np.diff(postings, prepend=0)
        deltas[starts] = postings[starts]
        yield shard, [
            _delta_encode(ids[in_shard]),
            _delta_encode(keys[span][starts]),
            counts,
            deltas,
        ]


def _serve_shard_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load this task's table shard, then probe it with each inverted list."""
    keys, units = np.empty(0, np.uint64), np.empty(0, np.int64)
    messages = (message for batch in batches for message in batch.to_pylist())
    for kind, group in groupby(messages, lambda message: message["kind"]):
        payloads = (
            [unpack_integers(packed) for packed in message["arrays"]]
            for message in group
        )
        if kind == TABLE:
            keys, units = _merge_table(payloads)
        elif kind == SIZES:
            for id_deltas, sizes in payloads:
                yield _build_sums_batch(
                    np.cumsum(id_deltas),
                    sizes,
                    np.zeros_like(sizes),
                    np.zeros_like(sizes),
                )
        elif len(keys):
            yield from (
                _sum_matched_weights(keys, units, *arrays) for arrays in payloads
            )


def _merge_table(chunks: Iterable[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, units = map(
        np.concatenate, zip(*((np.cumsum(deltas), units) for deltas, units in chunks))
    )
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(units.view(np.int64)[order], starts)


def _sum_matched_weights(
    keys: np.ndarray,
    units: np.ndarray,
    id_deltas: np.ndarray,
    key_deltas: np.ndarray,
    counts: np.ndarray,
    posting_deltas: np.ndarray,
) -> pa.RecordBatch:
    probe_keys = np.cumsum(key_deltas)
    counts = counts.view(np.int64)
    indices = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
    prefix_sums = lengths_to_offsets(posting_deltas)
    postings = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    matched = np.repeat(keys[indices] == probe_keys, counts)
    totals = np.zeros(len(id_deltas), np.int64)
    np.add.at(totals, postings[matched], np.repeat(units[indices], counts)[matched])
    n_found = np.bincount(postings[matched], minlength=len(id_deltas))
    return _build_sums_batch(
        np.cumsum(id_deltas), np.zeros_like(totals), n_found, totals
    )


def _build_sums_batch(*columns: np.ndarray) -> pa.RecordBatch:
    signed = [column.view(np.int64) for column in columns]
    return pa.record_batch(signed, names=["row_id", "n_tokens", "n_found", "units"])


def _iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= TABLE_BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _partition_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> Iterator[tuple[int, slice]]:
    min_keys = np.arange(n_shards, dtype=np.uint64) * np.uint64(2**64 // n_shards)
    bounds = [*np.searchsorted(sorted_keys, min_keys).tolist(), len(sorted_keys)]
    return (
        (shard, slice(lo, hi))
        for shard, (lo, hi) in enumerate(pairwise(bounds))
        if lo < hi
    )


def _build_message_batch(
    messages: Iterable[tuple[int, int, list[np.ndarray]]],
) -> pa.RecordBatch:
    rows = [
        (task, kind, list(map(pack_integers, arrays)))
        for task, kind, arrays in messages
    ]
    fields = {"task": pa.int32(), "kind": pa.int32(), "arrays": pa.list_(pa.binary())}
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=np.uint64(0))


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned integers as byte planes, omitting high-order planes that are all zero."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.uint64) << 8 * index for index, plane in enumerate(planes)
    )
