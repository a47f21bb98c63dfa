"""The gap-weighted subsequence kernel between words (Lodhi et al. 2002).

Each word is wrapped in boundary markers and represented by its four-character subsequences, with
weights that decay for every skipped character. Inserting a letter therefore only down-weights the
subsequences that span it. The kernel is the squared cosine similarity of two such feature vectors.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from ordermart.llm.blocks import PRIME_1, PRIME_2, concat_ranges, run_starts

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.6

WORD_BATCH_SIZE = 512

# Hash bits used as a subsequence's feature ID, and the leading bits of that ID used to prefilter.
FEATURE_BITS = 44
PREFILTER_BITS = 20


class SubsequenceMatrix(NamedTuple):
    """Sparse COO matrix with unit-norm rows: entry (`words[i]`, `features[i]`) is `weights[i]`."""

    words: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class LandmarkIndex:
    """Inverted index from subsequences to the landmark words the kernel is evaluated against."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        matrix = extract_subsequences(self.words)
        order = np.argsort(matrix.features, kind="stable")
        self._holders = matrix.words[order]
        self._weights = matrix.weights[order]
        self._starts = run_starts(matrix.features[order])
        self._counts = np.diff(self._starts, append=len(order))
        self._features = np.append(
            matrix.features[order][self._starts], 1 << FEATURE_BITS
        )
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        self._screen[matrix.features >> (FEATURE_BITS - PREFILTER_BITS)] = True

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between a small batch of words and the landmarks."""
        query = extract_subsequences(words)
        candidates = np.flatnonzero(
            self._screen[query.features >> (FEATURE_BITS - PREFILTER_BITS)]
        )
        feature_indices = np.searchsorted(self._features, query.features[candidates])
        is_match = self._features[feature_indices] == query.features[candidates]
        query_indices = candidates[is_match]
        feature_indices = feature_indices[is_match]
        counts = self._counts[feature_indices]
        posting_indices = concat_ranges(self._starts[feature_indices], counts)
        flat_indices = (
            np.repeat(query.words[query_indices] * len(self.words), counts)
            + self._holders[posting_indices]
        )
        cosines = np.zeros((len(words), len(self.words)), np.float32)
        products = (
            np.repeat(query.weights[query_indices], counts)
            * self._weights[posting_indices]
        )
        np.add.at(cosines.ravel(), flat_indices, products)
        return np.square(cosines, out=cosines)

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix for any number of words in batches of rows."""
        for start in range(0, len(words), WORD_BATCH_SIZE):
            yield self.kernel(words[start : start + WORD_BATCH_SIZE])

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's landmark kernel values and `coefficients`."""
        scores = [
            np.einsum("wl,l->w", block, coefficients)
            for block in self.kernel_blocks(words)
        ]
        return np.concatenate([np.empty(0, np.float32), *scores])


def extract_subsequences(words: Sequence[str]) -> SubsequenceMatrix:
    """Extract weighted subsequences from fewer than 2^17 words. Single-letter words yield none."""
    max_span = SUBSEQUENCE_LENGTH + MAX_SKIPPED
    delimited = "".join(f"^{word}$" for word in words)
    code_points = np.frombuffer(
        (delimited + " " * max_span).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_id_bits = np.repeat(
        np.arange(len(words), dtype=np.uint64) << (FEATURE_BITS + 2), lengths
    )
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(delimited))
    position_hashes = [code_points]
    for _ in range(SUBSEQUENCE_LENGTH):
        mixed = position_hashes[-1] * PRIME_1
        position_hashes.append((mixed ^ mixed >> 32) * PRIME_2)
    entries = []
    for offsets in combinations(range(1, max_span), SUBSEQUENCE_LENGTH - 1):
        hashes = sum(
            row[offset : offset + len(delimited)]
            for row, offset in zip(position_hashes[1:], (0, *offsets))
        )
        n_skipped = offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        entries.append(
            (word_id_bits | hashes >> (64 - FEATURE_BITS) << 2 | n_skipped)[
                remaining_chars > offsets[-1]
            ]
        )
    entries = np.sort(np.concatenate(entries)).view(np.int64)
    starts = run_starts(entries >> 2)
    decays = (DECAY ** np.arange(4)).astype(np.float32)
    weights = np.add.reduceat(decays[entries & 3], starts)
    entries = entries[starts] >> 2
    word_ids = entries >> FEATURE_BITS
    norms = np.sqrt(np.bincount(word_ids, np.square(weights))).astype(np.float32)
    return SubsequenceMatrix(
        word_ids, entries & ((1 << FEATURE_BITS) - 1), weights / norms[word_ids]
    )
