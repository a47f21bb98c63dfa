"""Word shingle sets as 64-bit hashes. Shingles are globally ordered by hash value."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ordermart.llm.blocks import (
    HASH_SEED,
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
    iter_text_blocks,
    window_hashes,
)

# When counting, partition the hash space so that a task holds about this many shingles at a time.
SHINGLES_PER_COUNT_FRAGMENT = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array, along with their row indices.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and
    a blank text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.rows, minlength=len(texts))
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()
    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts, counts)]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    rows = np.repeat(np.arange(len(texts)), counts)
    distinct_indices = run_starts(rows, shingles)
    return shingles[distinct_indices], rows[distinct_indices]


def set_digests(docs_df: DataFrame, width: int) -> DataFrame:
    """Return the shingle set `size` and 128-bit `digest` for each (`doc_id`, `text`) row."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, rows = shingle_sets(block["text"], width)
            sizes = np.bincount(rows, minlength=len(block))
            digests = _hash_shingle_sets(shingles, sizes)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "size": sizes, "digest": digests}
            )

    return docs_df.mapInArrow(compute_digests, "doc_id long, size long, digest binary")


def set_segments(docs_df: DataFrame, width: int, n_fragments: int) -> DataFrame:
    """Split each shingle set into `n_fragments` equal hash ranges, omitting empty segments."""

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, rows = shingle_sets(block["text"], width)
            sizes = np.bincount(rows, minlength=len(block))
            fragment_ids = _fragment_ids(shingles, n_fragments)
            starts = run_starts(rows, fragment_ids)
            yield pa.record_batch(
                {
                    "id": block["doc_id"].take(rows[starts]),
                    "digest": _hash_shingle_sets(shingles, sizes).take(rows[starts]),
                    "size": sizes[rows[starts]],
                    "fragment": fragment_ids[starts],
                    "shingles": _to_list_array(shingles, starts),
                }
            )

    return docs_df.mapInArrow(
        split_into_segments,
        "id long, digest binary, size long, fragment int, shingles array<long>",
    )


def count_unshared_shingles(
    docs_df: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Count the shingles found in no other row as `unshared` per `id`, omitting zero counts.

    Each block emits a shingle once, with a document ID only if exactly one row contains it. This
    limits skew: a fragment receives at most one entry per block for even the most frequent shingle.
    Partial counts are likewise shuffled as one list per bucket of document IDs and then summed.
    """
    n_fragments = max(1, math.ceil(n_shingles / SHINGLES_PER_COUNT_FRAGMENT))
    n_fragments = max(n_fragments, docs_df.sparkSession.sparkContext.defaultParallelism)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, rows = shingle_sets(block["text"], width)
            unique_indices, duplicate_indices = _unique_and_duplicate_indices(shingles)
            unique_fragments = _fragment_ids(shingles[unique_indices], n_fragments)
            duplicate_fragments = _fragment_ids(
                shingles[duplicate_indices], n_fragments
            )
            fragment_ids = np.union1d(
                unique_fragments[run_starts(unique_fragments)],
                duplicate_fragments[run_starts(duplicate_fragments)],
            )
            starts = np.searchsorted(unique_fragments, fragment_ids)
            yield pa.record_batch(
                {
                    "fragment": fragment_ids,
                    "lone": _to_list_array(shingles[unique_indices], starts),
                    "owners": _to_list_array(
                        block["doc_id"].to_numpy()[rows[unique_indices]], starts
                    ),
                    "repeated": _to_list_array(
                        shingles[duplicate_indices],
                        np.searchsorted(duplicate_fragments, fragment_ids),
                    ),
                }
            )

    def compute_partial_counts(fragment: pa.Table) -> pa.Table:
        candidates, doc_ids, duplicates = (
            pc.list_flatten(fragment[name]).to_numpy()
            for name in ("lone", "owners", "repeated")
        )
        unique_indices, _ = _unique_and_duplicate_indices(
            np.concatenate([candidates, duplicates])
        )
        ids, counts = np.unique(
            doc_ids[unique_indices[unique_indices < len(doc_ids)]], return_counts=True
        )
        buckets = _fragment_ids(
            extend_hash(HASH_SEED, ids.view(np.uint64)), n_fragments
        )
        order = np.argsort(buckets, kind="stable")
        starts = run_starts(buckets[order])
        return pa.table(
            {
                "bucket": buckets[order][starts],
                "ids": _to_list_array(ids[order], starts),
                "counts": _to_list_array(counts[order], starts),
            }
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in ("ids", "counts")}
        )
        totals = entries.group_by("ids", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table({"id": totals["ids"], "unshared": totals["counts_sum"]})

    schema = "fragment int, lone array<long>, owners array<long>, repeated array<long>"
    return (
        docs_df.mapInArrow(partition_shingles, schema)
        .groupBy("fragment")
        .applyInArrow(
            compute_partial_counts, "bucket int, ids array<long>, counts array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "id long, unshared long")
    )


def _unique_and_duplicate_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of values occurring once, and one index per repeated value, in value order."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    is_unique = np.diff(starts, append=len(values)) == 1
    return order[starts[is_unique]], order[starts[~is_unique]]


def _fragment_ids(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    return ((shingles >> 32) * np.uint64(n_fragments) >> 32).astype(np.int32)


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)), values.view(np.int64)
    )


def _hash_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(shingles[start:stop]) for start, stop in bounds],
        pa.binary(),
    )
