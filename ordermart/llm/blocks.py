"""Shared executor-side helpers for size-bounded text batching, word splitting and hashing."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 128

# The seed of Spark's `xxhash64` and the five primes of the XXH64 algorithm.
HASH_SEED = np.uint64(42)
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded words in text order: word `i` is `distinct[codes[i]]` in row `rows[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_strings(self.distinct)[self.codes]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of whole rows, yielding each once it reaches `block_bytes`."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                block = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = block_bytes
                yield block
    if buffer:
        block, buffer = pa.concat_batches(buffer), []
        yield block
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses idle Python workers, and Arrow and numpy have separate allocators. Without this,
    every worker would retain the peak memory usage of both.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
    )
    return TokenizedBlock(
        words.dictionary, codes[is_non_empty], row_indices[is_non_empty]
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, including the final end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash for each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Update each hash with one more value, matching Spark's `xxhash64` on an array of longs."""
    state = (hashes + PRIME_5 + np.uint64(8)) ^ (
        _rotate_left(values * PRIME_2, 31) * PRIME_1
    )
    state = _rotate_left(state, 27) * PRIME_1 + PRIME_4
    for shift, prime in ((33, PRIME_2), (29, PRIME_3)):
        state ^= state >> shift
        state *= prime
    state ^= state >> 32
    return state


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values. The values must be well-mixed hashes."""
    n_windows = max(len(values) - window_size + 1, 0)
    state = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        state += values[offset : offset + n_windows]
        state *= PRIME_1
        state ^= state >> 32
    return state


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
