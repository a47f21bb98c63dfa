"""Bit-level text scoring with online logistic context mixing, based on Mahoney's PAQ compressors.

Five predictors each produce a logit per bit. Four are context models (orders 2, 3 and 5, and the
current word prefix) backed by counts over the training corpus. The fifth is a match model, which
predicts the byte that followed the last four bytes earlier in the same text. A gate selects the
mixer weights, and an adaptive refiner calibrates the result. Both weights and refiner are updated
online during scoring.

Every text starts from the same state and adapts only to bytes already scored, so its score is a
valid probability that is independent of other texts. This also lets a task score many texts in
parallel, one per lane, and update the weights after each fixed-size step.

A key is a seven-byte encoding of a context followed by the next byte. Keys are not hashed and never
collide. A gram is a byte plus the preceding bytes its contexts use, as one little-endian integer.
Grams repeat, so values that depend only on the gram are computed once and reused.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermart.llm.blocks import (
    PRIME_1,
    PRIME_3,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_bytes,
)

CONTEXT_ORDERS = (2, 3, 5)
MATCH_ORDER = 4
MATCH_HASH_BITS = 14
N_PREDICTORS = len(CONTEXT_ORDERS) + 2

# Match outcome: the number of bits from the first mispredicted bit onward, or 9 if there is no match.
OUTCOMES = np.array([diff.bit_length() for diff in range(257)], np.uint8)
N_OUTCOMES = 10

# Contexts are looked up for all lanes at once, then mixed in chunks that fit in the CPU cache.
LANES = 128
CACHED_LANES = 16
STEP_BYTES = 128
CACHED_GRAMS = 1 << 14
CACHE_LINE_BYTES = 64

# End-of-text marker. This byte never occurs in UTF-8.
END_BYTE = 0xFF

# Logits are quantized to integer multiples of this unit.
LOGIT_UNIT = 1 / 12
PRIOR_COUNT = 0.3

# Gate index by length of the current word prefix, up to seven bytes.
GATES = np.array([0, 1, 1, 2, 2, 2, 3, 3])
N_GATES = 4

# The refiner is piecewise linear, with one gain up to this logit and another beyond it.
REFINER_SCALE = 2.0

# Refined odds are computed in base 2 and clipped to a logit magnitude of 30.
BITS_PER_LOGIT = math.log2(math.e)
MAX_EXPONENT = 30 * BITS_PER_LOGIT

MIXER_LEARNING_RATE = 0.0015
REFINER_LEARNING_RATE = 0.0004

# Per gate and bit: the loss Hessian w.r.t. the weights, with the negative gradient as an extra column.
NEWTON_STATS_SHAPE = (N_GATES, 8, N_PREDICTORS, N_PREDICTORS + 1)
# Regularization keeps the weights near their initial values on small samples. Updates are also clipped.
RIDGE_PENALTY = 50.0
MAX_WEIGHT_SHIFT = 0.3

# Maps sorted keys to packed logits: eight per key, each signed in favour of the observed bit.
LogitLookup = Callable[[np.ndarray], np.ndarray]


class Counts(NamedTuple):
    """Sorted distinct keys and their occurrence counts (`times`)."""

    keys: np.ndarray
    times: np.ndarray


class CaseCounts(NamedTuple):
    """Distinct cases, i.e. (gram, match outcome) pairs, and their occurrence counts (`times`).

    A case determines a byte's keys, logits and gate, so these are sufficient statistics for training.
    """

    grams: np.ndarray
    outcomes: np.ndarray
    times: np.ndarray


class Logits(NamedTuple):
    """Sorted distinct keys and their `packed` logits."""

    keys: np.ndarray
    packed: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found, and logits that are valid only where it is true."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.uint64)
        idx = np.searchsorted(self.keys, keys)
        return self.keys.take(idx, mode="clip") == keys, self.packed.take(
            idx, mode="clip"
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's logits. The table must hold the key or all counted keys of its context.

        A byte unseen in its context reuses the logits of the longest bit prefix it shares with a
        seen byte. The first differing bit gets the negated logit, and the remaining bits get zero.
        """
        if not len(self.keys):
            return np.zeros(len(keys), np.uint64)
        right = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        left = np.maximum(right - 1, 0)
        nearest = np.where(
            (self.keys[left] ^ keys) < (self.keys[right] ^ keys), left, right
        )
        votes = _build_match_votes().take(
            np.minimum(self.keys[nearest] ^ keys, 256).view(np.int64), axis=0
        )
        return (self.packed[nearest].view(np.int8) * votes.ravel()).view(np.uint64)


class GramCache(NamedTuple):
    """Grams with precomputed scoring rows that need no lookup, most frequent first."""

    grams: np.ndarray
    rows: np.ndarray


EMPTY_GRAM_CACHE = GramCache(
    np.empty(0, np.uint64), np.empty((0, N_PREDICTORS), np.uint64)
)


class Mixer(NamedTuple):
    """Mixer weights per gate, predictor and bit, and the refiner's two gains."""

    weights: np.ndarray
    gains: np.ndarray


class Step(NamedTuple):
    """Scoring inputs for the next window of bytes in each active lane.

    Each byte has packed `logits` per predictor and an index in `gates`. `inside` is false for padding.
    """

    logits: np.ndarray
    gates: np.ndarray
    inside: np.ndarray


def untrained_mixer() -> Mixer:
    """Return a mixer with uniform weights and an identity refiner."""
    weights = np.full((N_GATES, N_PREDICTORS * 8), 0.3, np.float32)
    return Mixer(weights, np.ones(2, np.float32))


def empty_logits() -> Logits:
    """Return an empty logit table."""
    return Logits(np.empty(0, np.uint64), np.empty(0, np.uint64))


def count_cases(texts: pa.Array) -> CaseCounts:
    """Count (gram, match outcome) pairs over all bytes of the texts, including end markers."""
    framed, starts, lengths = _frame_texts(texts)
    by_outcome = [[np.empty(0, np.uint64)] for _ in range(N_OUTCOMES)]
    for text_idx in _bucket_by_length(lengths):
        match_model = _MatchModel(len(text_idx))
        for window, valid_mask in _iter_step_windows(
            framed, starts[text_idx], lengths[text_idx]
        ):
            diffs = match_model.differences(*_match_slots_and_entries(window))
            outcomes = OUTCOMES.take(diffs[valid_mask], mode="wrap")
            grams = _extract_grams(window[valid_mask]).take(
                np.argsort(outcomes, kind="stable"), mode="wrap"
            )
            for bucket, bounds in zip(
                by_outcome, pairwise(lengths_to_offsets(np.bincount(outcomes)))
            ):
                bucket.append(grams[slice(*bounds)])
    grams, counts = zip(
        *(_run_length_encode(_concat_and_sort(bucket)) for bucket in by_outcome)
    )
    outcomes = np.repeat(np.arange(N_OUTCOMES, dtype=np.uint8), list(map(len, grams)))
    return CaseCounts(
        np.concatenate(grams), outcomes, np.concatenate(counts).view(np.uint64)
    )


def merge_cases(parts: Iterable[CaseCounts]) -> CaseCounts:
    """Sum one or more tables of case counts and return the result sorted by gram."""
    grams, outcomes, counts = map(np.concatenate, zip(*parts))
    order = np.lexsort((outcomes, grams))
    grams, outcomes = grams[order], outcomes[order]
    starts = run_starts(grams, outcomes)
    return CaseCounts(
        grams[starts], outcomes[starts], np.add.reduceat(counts[order], starts)
    )


def count_contexts(texts: pa.Array) -> Counts:
    """Count how often each byte follows each context."""
    return context_counts(count_cases(texts))


def context_counts(cases: CaseCounts) -> Counts:
    """Aggregate case counts into counts per (context, next byte) key."""
    by_context = ((keys, run_starts(keys)) for keys in _iter_context_keys(cases.grams))
    return merge_counts(
        Counts(keys[idx], np.add.reduceat(cases.times, idx)) for keys, idx in by_context
    )


def merge_counts(parts: Iterable[Counts]) -> Counts:
    """Sum one or more count tables by key."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return Counts(keys[starts], np.add.reduceat(counts[order], starts))


def most_frequent_grams(cases: CaseCounts, top_k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `top_k` most frequent grams in merged cases and their counts, sorted by gram."""
    starts = run_starts(cases.grams)
    counts = np.add.reduceat(cases.times, starts)
    top_idx = np.sort(np.argsort(counts)[::-1][:top_k])
    return cases.grams[starts[top_idx]], counts[top_idx]


def build_gram_cache(grams: np.ndarray, counts: np.ndarray, table: Logits) -> GramCache:
    """Precompute scoring rows for grams whose keys are all in the table. `grams` must be sorted."""
    cacheable = np.all(
        [table.find(keys)[0] for keys in _iter_context_keys(grams)], axis=0
    )
    grams = grams[cacheable][np.argsort(counts[cacheable])[::-1]]
    return (
        GramCache(grams, _gram_rows(grams, table.look_up))
        if len(grams)
        else EMPTY_GRAM_CACHE
    )


def get_lookup_grams(texts: pa.Array, gram_cache: GramCache) -> np.ndarray:
    """Return the sorted distinct grams that `compute_code_lengths` looks up for these texts."""
    uncached_grams, _ = _index_grams(*_frame_texts(texts), gram_cache.grams)
    return _sorted_unique([uncached_grams])


def get_lookup_keys(grams: np.ndarray) -> np.ndarray:
    """Return the distinct keys needed for these grams, in lookup order."""
    return _sorted_unique(
        [keys[run_starts(keys)] for keys in _iter_context_keys(grams)]
    )


def build_logit_table(counts: Counts, left_out: int = 0) -> Logits:
    """Convert counts to per-bit logits. Each context must include all its observed next bytes.

    `left_out` is subtracted from each key's own count, so 1 gives leave-one-out estimates.
    """
    keys, key_counts = counts
    logits = np.empty((len(keys), 8), np.int8)
    child_counts = key_counts.view(np.int64)
    for bit in range(8):
        starts = run_starts(keys >> (bit + 1))
        totals = np.add.reduceat(key_counts.view(np.int64), starts)
        parent_counts = np.repeat(totals, np.diff(starts, append=len(keys)))
        n_same = (child_counts - left_out).astype(np.float32)
        n_opposite = (parent_counts - child_counts).astype(np.float32)
        log_odds = np.log(n_same + PRIOR_COUNT) - np.log(n_opposite + PRIOR_COUNT)
        logits[:, 7 - bit] = np.clip(np.rint(log_odds / LOGIT_UNIT), -127, 127)
        child_counts = parent_counts
    return Logits(keys, logits.view(np.uint64).ravel())


def compute_code_lengths(
    texts: pa.Array,
    lookup_fn: LogitLookup,
    mixer: Mixer,
    gram_cache: GramCache = EMPTY_GRAM_CACHE,
) -> np.ndarray:
    """Return the code length of each text in bits, including its end marker."""
    bits = np.zeros(len(texts))
    for text_idx, steps in _iter_lane_groups(texts, lookup_fn, gram_cache):
        scorer = _AdaptiveScorer(len(text_idx), mixer)
        for step in steps:
            bits[text_idx[: len(step.logits)]] += scorer.read(step)
    return bits


def fit_mixer_on_texts(texts: pa.Array, lookup_fn: LogitLookup) -> Mixer:
    """Fit the initial mixer state on the given texts."""
    return fit_mixer_from_stats(compute_newton_stats(count_cases(texts), lookup_fn))


def compute_newton_stats(cases: CaseCounts, lookup_fn: LogitLookup) -> np.ndarray:
    """Compute the Hessian and negative gradient at the untrained weights. Both are additive over cases."""
    packed = _gram_logits(cases.grams, lookup_fn)
    gates = GATES.take(_word_lengths(cases.grams))
    packed[:, -1] = _build_match_logits()[run_starts(OUTCOMES)].take(cases.outcomes)
    stats = np.zeros(NEWTON_STATS_SHAPE)
    for gate, weights in enumerate(untrained_mixer().weights):
        bit_weights = (weights * LOGIT_UNIT).reshape(N_PREDICTORS, 1, 8).T.copy()
        case_idx = np.flatnonzero(gates == gate)
        for start in range(0, len(case_idx), CACHED_LANES * STEP_BYTES):
            chunk = case_idx[start : start + CACHED_LANES * STEP_BYTES]
            logits = (
                packed.take(chunk, axis=0).view(np.int8).reshape(-1, N_PREDICTORS, 8)
            )
            inputs = logits.T.astype(np.float64, order="C")
            error = 1 / (1 + np.exp(bit_weights @ inputs))
            weighted_error = error * cases.times[chunk].astype(np.float64)
            stats[gate, ..., :-1] += (
                inputs @ (inputs * (weighted_error * (1 - error) * LOGIT_UNIT)).mT
            )
            stats[gate, ..., -1:] += inputs @ weighted_error.mT
    return stats * LOGIT_UNIT


def fit_mixer_from_stats(stats: np.ndarray) -> Mixer:
    """Apply one Newton step to the untrained mixer, using summed `compute_newton_stats` results."""
    weights, gains = untrained_mixer()
    updates = np.linalg.solve(
        stats[..., :-1] + RIDGE_PENALTY * np.eye(N_PREDICTORS), stats[..., -1:]
    )
    updates = (
        updates[..., 0]
        .transpose(0, 2, 1)
        .reshape(weights.shape)
        .clip(-MAX_WEIGHT_SHIFT, MAX_WEIGHT_SHIFT)
    )
    return Mixer(weights + updates.astype(np.float32), gains)


class _AdaptiveScorer:
    """Online mixer and refiner state for one group of lanes.

    Every logit is signed in favour of the observed bit. Mixing and refining are odd functions
    that do not take that bit as input, so the probabilities of the two outcomes still sum to one.
    """

    def __init__(self, n_lanes: int, mixer: Mixer):
        self.weights = np.repeat(mixer.weights[None], n_lanes, axis=0)
        self.gains = np.repeat(mixer.gains[None], n_lanes, axis=0)
        self.first_sets = np.arange(0, n_lanes * N_GATES, N_GATES)[:, None]
        self.gate_rates = np.eye(N_GATES, dtype=np.float32) * MIXER_LEARNING_RATE
        # As matrix products, `spread` broadcasts a bit's value to its predictors and `gather` sums
        # them per bit. Summing two bytes at a time fills the SIMD registers.
        self.spread = np.tile(np.eye(8, dtype=np.float32) * LOGIT_UNIT, N_PREDICTORS)
        self.gather = _allocate_aligned(2 * N_PREDICTORS * 8, 2 * 8)
        self.gather[:] = np.kron(np.eye(2), self.spread.T)
        self.per_input = _allocate_aligned(
            2, CACHED_LANES, STEP_BYTES, N_PREDICTORS * 8
        )
        self.per_bit = _allocate_aligned(4, CACHED_LANES, STEP_BYTES * 8)
        self.ones = np.ones(STEP_BYTES * 8, np.float32)

    def read(self, step: Step) -> np.ndarray:
        """Score one step, apply a gradient update, and return the code length per lane in bits."""
        n_lanes = len(step.logits)
        logits = step.logits.view(np.int8)
        weight_idx = step.gates + self.first_sets[:n_lanes]
        scaled_gains = self.gains[:n_lanes, None] * -BITS_PER_LOGIT
        parts = [
            self._mix(
                logits[chunk],
                step.gates[chunk],
                weight_idx[chunk],
                scaled_gains[chunk],
                step.inside[chunk],
            )
            for chunk in (
                slice(start, start + CACHED_LANES)
                for start in range(0, n_lanes, CACHED_LANES)
            )
        ]
        bits, gain_grads, weight_updates = map(np.concatenate, zip(*parts))
        self.gains[:n_lanes] *= np.exp(
            (REFINER_LEARNING_RATE * gain_grads[..., 0]).clip(-0.2, 0.2)
        )
        self.weights[:n_lanes] += weight_updates.clip(-0.1, 0.1)
        return bits.astype(np.float64)

    def _mix(
        self,
        logits: np.ndarray,
        gates: np.ndarray,
        weight_idx: np.ndarray,
        scaled_gains: np.ndarray,
        valid_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code lengths, gain gradients and weight updates for a chunk of lanes."""
        n_lanes = len(logits)
        inputs = self.per_input[0, :n_lanes]
        weighted = self.per_input[1, :n_lanes]
        clipped = self.per_bit[0, :n_lanes]
        excess = self.per_bit[1, :n_lanes]
        error_odds = self.per_bit[2, :n_lanes]
        normalizer = self.per_bit[3, :n_lanes]
        inputs[:] = logits
        self.weights.reshape(-1, N_PREDICTORS * 8).take(
            weight_idx, axis=0, mode="wrap", out=weighted
        )
        weighted *= inputs
        paired_shape = (n_lanes, STEP_BYTES // 2, -1)
        np.matmul(
            weighted.reshape(paired_shape),
            self.gather,
            out=excess.reshape(paired_shape),
        )

        excess -= excess.clip(-REFINER_SCALE, REFINER_SCALE, out=clipped)
        segments = self.per_bit[:2, :n_lanes].transpose(1, 0, 2)
        np.matmul(scaled_gains, segments, out=error_odds[:, None])
        np.exp2(
            error_odds.clip(-MAX_EXPONENT, MAX_EXPONENT, out=error_odds), out=error_odds
        )
        if not valid_mask.all():
            error_odds.reshape(n_lanes, STEP_BYTES, 8)[~valid_mask] = 0
        error = np.divide(
            error_odds, np.add(error_odds, 1, out=normalizer), out=error_odds
        )
        bits = np.vecdot(np.log2(normalizer, out=normalizer), self.ones)

        gain_grads = segments @ error[..., None]
        inputs *= np.matmul(
            error.reshape(n_lanes, STEP_BYTES, 8), self.spread, out=weighted
        )
        return (
            bits,
            gain_grads,
            self.gate_rates.take(gates, axis=0, mode="wrap").mT @ inputs,
        )


class _MatchModel:
    """Per-lane hash tables of the byte that last followed each context in an earlier step."""

    def __init__(self, n_lanes: int):
        self.entries = np.zeros(n_lanes << MATCH_HASH_BITS, np.uint16)
        self.first_slots = np.arange(n_lanes)[:, None] << MATCH_HASH_BITS

    def differences(self, slots: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the XOR of predicted and actual bytes (256 if no match) and store the new entries."""
        idx = (slots + self.first_slots[: len(slots)]).ravel()
        entries = entries.ravel()
        diffs = self.entries.take(idx, mode="wrap") ^ entries
        self.entries[idx] = entries
        return np.minimum(diffs, 256).reshape(slots.shape)


def _match_slots_and_entries(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of each gram's context and its entry: a checksum and the next byte."""
    hashes = (grams << 8 >> (64 - 8 * MATCH_ORDER)) * PRIME_3
    entries = (
        (hashes >> 32).astype(np.uint16) & 0xFF00
        | 0x100
        | (grams >> 56).astype(np.uint16)
    )
    return (hashes >> (64 - MATCH_HASH_BITS)).view(np.int64), entries


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized float32 array aligned to a CPU cache line."""
    n_bytes = 4 * math.prod(shape)
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(np.float32)
        .reshape(shape)
    )


def _build_match_votes() -> np.ndarray:
    """Build per-bit votes by byte XOR: 1 before the first mismatch, -1 at it, then 0. Row 256 is all 0."""
    mismatches = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int8
    )
    votes = np.where(mismatches.cumsum(axis=1) - mismatches == 0, 1 - 2 * mismatches, 0)
    return np.vstack([votes, np.zeros(8)]).astype(np.int8)


def _build_match_logits() -> np.ndarray:
    """Build the match model's packed logits, indexed by the XOR of predicted and actual bytes."""
    return (_build_match_votes() * round(2 / LOGIT_UNIT)).view(np.uint64)[:, 0]


def _word_lengths(grams: np.ndarray) -> np.ndarray:
    """Return the length of the word prefix before each gram's last byte, capped at seven."""
    delimiters = (grams.view(np.uint8) <= 32).view(np.uint64) << 8
    for shift in (8, 16, 32):
        delimiters |= delimiters >> shift
    return 7 - np.bitwise_count(delimiters >> 8)


def _iter_context_keys(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per context model, holding the key of every gram.

    Fixed-order keys store their order in the top byte, which is 0 or above 32 for word keys.
    Sorted grams produce runs of equal keys.
    """
    next_byte, history = grams >> 56, grams << 8
    for order in CONTEXT_ORDERS:
        yield history >> (64 - 8 * order) << 8 | next_byte | order << 56
    yield history >> (64 - 8 * _word_lengths(grams).astype(np.uint64)) << 8 | next_byte


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _concat_and_sort(parts: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(parts)
    values.sort()
    return values


def _sorted_unique(parts: list[np.ndarray]) -> np.ndarray:
    values = _concat_and_sort(parts)
    return values[run_starts(values)]


def _extract_grams(framed: np.ndarray) -> np.ndarray:
    """Convert eight-byte windows to grams, zeroing the two oldest bytes unless the word prefix uses them."""
    grams = framed.copy()
    delimiters = (grams.view(np.uint8) <= 32).view(np.uint64) << 8
    n_unused = (delimiters > 0).view(np.uint8) + (delimiters > 0x100).view(np.uint8)
    grams &= (~np.array([0, 0xFF, 0xFFFF], np.uint64)).take(n_unused, mode="wrap")
    return grams


def _index_grams(
    framed: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    cached_grams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grams to append to `cached_grams`, and each byte's index in the combined vocabulary.

    A gram is duplicated only if a hash collision evicted it. Padding between texts maps to gram 0.
    """
    is_padding = np.zeros(len(framed), bool)
    is_padding[concat_ranges(starts + lengths, np.full(len(starts), 7))] = True
    vocab = np.zeros(len(cached_grams) + 1 + len(framed), np.uint64)
    vocab_size = len(cached_grams) + 1
    gram_ids = np.empty(len(framed), np.min_scalar_type(len(vocab)))
    hash_bits = max(len(framed) // 3, 3 * len(cached_grams)).bit_length()
    hash_table = np.zeros(1 << hash_bits, gram_ids.dtype)

    def hash_grams(grams: np.ndarray) -> np.ndarray:
        return (grams * PRIME_1 >> (64 - hash_bits)).view(np.int64)

    vocab[: len(cached_grams)] = cached_grams
    hash_table[hash_grams(cached_grams[::-1])] = np.arange(
        len(cached_grams) - 1, -1, -1
    )
    for start in range(0, len(framed), CACHED_GRAMS):
        chunk = slice(start, start + CACHED_GRAMS)
        grams = _extract_grams(framed[chunk])
        grams[is_padding[chunk]] = 0
        slots = hash_grams(grams)
        ids = hash_table.take(slots, mode="wrap", out=gram_ids[chunk])
        misses = np.flatnonzero(vocab.take(ids, mode="wrap") != grams)
        vocab[vocab_size : vocab_size + len(misses)] = grams[misses]
        hash_table[slots[misses]] = ids[misses] = np.arange(
            vocab_size, vocab_size + len(misses)
        ).astype(ids.dtype)
        vocab_size += len(misses)
    return vocab[len(cached_grams) : vocab_size].copy(), gram_ids


def _gram_logits(grams: np.ndarray, lookup_fn: LogitLookup) -> np.ndarray:
    """Return a row of packed logits per gram, fetching all distinct keys in a single lookup."""
    keys, run_lengths = zip(*map(_run_length_encode, _iter_context_keys(grams)))
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    run_logits = np.split(
        lookup_fn(unique_keys)[inverse], np.cumsum(list(map(len, keys)))
    )
    logits = np.zeros((len(grams), N_PREDICTORS), np.uint64)
    for predictor, repeats in enumerate(run_lengths):
        logits[:, predictor] = np.repeat(run_logits[predictor], repeats)
    return logits


def _frame_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding view of each byte with its seven predecessors, plus text offsets and lengths."""
    data, offsets = text_bytes(texts)
    encoded_texts = (data[start:stop].tobytes() for start, stop in pairwise(offsets))
    # Left-pad each text with seven zero bytes as its initial context.
    framed = b"".join(
        bytes(7) + text + bytes([END_BYTE]) for text in encoded_texts
    ) + bytes(7 + STEP_BYTES)
    view = np.ndarray(len(framed) - 7, "<u8", framed, strides=1)
    return view, offsets[:-1] + 8 * np.arange(len(texts)), np.diff(offsets) + 1


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Group text indices into buckets of similar length, longest first."""
    by_length = np.argsort(-lengths, kind="stable")
    return (by_length[start : start + LANES] for start in range(0, len(lengths), LANES))


def _iter_step_windows(
    per_byte: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-byte values for each step of a lane group, with a mask that excludes padding."""
    windows = np.lib.stride_tricks.sliding_window_view(per_byte, STEP_BYTES)
    prefix_masks = np.tri(STEP_BYTES + 1, STEP_BYTES, -1, bool)
    for offset in range(0, lengths[0], STEP_BYTES):
        idx = starts[lengths > offset] + offset
        yield windows[idx], prefix_masks.take(
            lengths[: len(idx)] - offset, axis=0, mode="clip"
        )


def _gram_rows(grams: np.ndarray, lookup_fn: LogitLookup) -> np.ndarray:
    """Build each gram's row of packed logits, with its slot, entry and gate in the match logit column.

    This layout lets a single memory access fetch everything needed to score a byte.
    """
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    logits = _gram_logits(unique_grams, lookup_fn)
    slots, entries, gates = _spare_fields(logits)
    slots[:], entries[:] = _match_slots_and_entries(unique_grams)
    gates[:] = GATES.take(_word_lengths(unique_grams))
    return logits.take(inverse, axis=0)


def _spare_fields(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fields = logits.view(np.uint16)
    return fields[..., -3], fields[..., -2], fields[..., -1]


def _iter_lane_groups(
    texts: pa.Array, lookup_fn: LogitLookup, gram_cache: GramCache = EMPTY_GRAM_CACHE
) -> Iterator[tuple[np.ndarray, Iterator[Step]]]:
    """Yield the text indices and scoring steps of each length bucket, longest first."""
    framed, starts, lengths = _frame_texts(texts)
    uncached_grams, gram_ids = _index_grams(framed, starts, lengths, gram_cache.grams)
    gram_rows = np.concatenate([gram_cache.rows, _gram_rows(uncached_grams, lookup_fn)])
    match_logits = _build_match_logits()

    def iter_steps(text_idx: np.ndarray) -> Iterator[Step]:
        match_model = _MatchModel(len(text_idx))
        for ids, valid_mask in _iter_step_windows(
            gram_ids, starts[text_idx], lengths[text_idx]
        ):
            logits = gram_rows.take(ids, axis=0, mode="wrap")
            slots, entries, gates = _spare_fields(logits)
            gates = gates.astype(np.intp)
            diffs = match_model.differences(slots, entries)
            logits[..., -1] = match_logits.take(diffs, mode="wrap")
            yield Step(logits, gates, valid_mask)

    for text_idx in _bucket_by_length(lengths):
        yield text_idx, iter_steps(text_idx)
