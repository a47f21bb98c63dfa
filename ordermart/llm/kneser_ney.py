"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998) as a Spark table.

The model is stored in additive form. An n-gram's weight is its log-probability gain over backing
off, plus its own backoff weight as a context. A text's log probability is then the unknown-word log
probability per token plus the weights of all matching n-grams, so scoring is one join and one sum.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.blocks import (
    HASH_SEED,
    extend_hash,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)
from ordermart.llm.count_join import sum_weights
from ordermart.llm.frames import Materializer, scratch_tables, select_texts

START = np.uint64(1)
END = np.uint64(2)
STUTTER = np.uint64(3)

# N-grams are looked up by the leading 48 bits of their hash.
KEY_MASK = -1 << 16

# Discounts for counts 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class KneserNeyModel(NamedTuple):
    """A fitted model. `weights` has `key` and `weight`; `weight` and `unknown` are natural logs."""

    order: int
    weights: DataFrame
    unknown: float


def fit(
    training_docs: DataFrame, checkpoint: Materializer, order: int = 3
) -> KneserNeyModel:
    """Fit a model on the `text` column and materialize its weight table with `checkpoint`."""
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2.")
    with scratch_tables(training_docs.sparkSession) as checkpoint_temp:
        unigrams, *higher_orders = _adjusted_counts(
            training_docs, order, checkpoint_temp
        )
        count_histogram = _counts_of_counts(unigrams)
        total, backoff = unigrams.agg(
            *_context_sums(discounts(count_histogram))
        ).first()
        # Spread the discounted unigram mass uniformly over the vocabulary plus one unknown word.
        unknown_prob = (backoff or 1.0) / (count_histogram.total() + 1)
        prob_columns = {
            "own": _discounted_probability(
                discounts(count_histogram), F.lit(total or 1)
            ),
            "lower": F.lit(unknown_prob),
        }
        order_probs = checkpoint_temp(_interpolate(unigrams.withColumns(prob_columns)))
        weights = order_probs.drop("chance")
        for ngrams in higher_orders:
            order_discounts = discounts(_counts_of_counts(ngrams))
            contexts = checkpoint_temp(
                ngrams.groupBy("context").agg(*_context_sums(order_discounts))
            )
            discounted_prob = _discounted_probability(
                order_discounts, F.col("total")
            ).alias("own")
            discounted = ngrams.join(contexts, "context").select(
                "key", "suffix", discounted_prob, "backoff"
            )
            # Checkpoint between the two joins so their shuffle files are never on disk together.
            with scratch_tables(training_docs.sparkSession) as checkpoint_join:
                joined = checkpoint_join(discounted).join(
                    order_probs.toDF("suffix", "chance", "_"), "suffix"
                )
                backoff_prob = F.col("backoff") * F.col("chance")
                interpolated = _interpolate(joined.withColumn("lower", backoff_prob))
                order_probs = checkpoint_temp(
                    interpolated.drop("chance")
                    if ngrams is higher_orders[-1]
                    else interpolated
                )
            backoffs = contexts.select("context", F.log("backoff"))
            weights = weights.union(order_probs.drop("chance")).union(backoffs)
        weights = weights.withColumn("key", F.col("key").bitwiseAND(KEY_MASK))
        return KneserNeyModel(order, checkpoint(weights), math.log(unknown_prob))


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, text_bytes: int
) -> DataFrame:
    """Compute `perplexity` per `row_id`. `text_bytes` is the approximate total size of the texts."""
    order = model.order

    def extract_occurrences(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, lengths = tokenize_and_pad(texts, order)
        rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        # An n-gram that crosses a text boundary has END before START, so it is never in the model.
        keys = [extend_hash(HASH_SEED, tokens)]
        for n in range(1, order):
            keys.append(extend_hash(keys[-1][:-1], tokens[n:]))
        # Only a text's last START acts as a context, so mask n-grams ending at an earlier one.
        is_padding = np.append((tokens[:-1] == START) & (tokens[1:] == START), False)
        for n, order_keys in enumerate(keys):
            order_keys[is_padding[n:]] = 0
        masked_keys = np.concatenate(keys) & np.int64(KEY_MASK).view(np.uint64)
        return (
            lengths - (order - 1),
            np.concatenate([rows[n:] for n in range(order)]),
            masked_keys,
        )

    sums = sum_weights(docs, model.weights, extract_occurrences, text_bytes)
    mean_log_prob = F.col("weight") / F.col("n_tokens") + model.unknown
    return sums.select("row_id", F.exp(-mean_log_prob).alias("perplexity"))


def tokenize_and_pad(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens of all texts, padded with START and END, and each padded length.

    Tokens are words and trailing punctuation marks. From its third consecutive occurrence, a word
    maps to a different token, because a model of ordinary text would otherwise assign a high
    probability to a long run of "the".
    """
    words = split_words(pc.replace_substring_regex(texts, r"[.,;:?!](?:\s|$)", r" \0"))
    hashes = words.hashes()
    codes = words.codes
    rows = words.rows
    is_excess_repeat = (
        (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (rows[2:] == rows[:-2])
    )
    hashes[2:][is_excess_repeat] += STUTTER
    lengths = np.bincount(rows, minlength=len(texts)) + order
    tokens = np.full(lengths.sum(), START)
    tokens[np.arange(len(rows)) + rows * order + (order - 1)] = hashes
    tokens[lengths_to_offsets(lengths)[1:] - 1] = END
    return tokens, lengths


def discounts(count_histogram: Counter) -> tuple[float, ...]:
    """Estimate the three discounts for one n-gram order from its counts of counts."""
    if not all(count_histogram[count] for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    base = count_histogram[1] / (count_histogram[1] + 2 * count_histogram[2])
    estimates = tuple(
        k - (k + 1) * base * count_histogram[k + 1] / count_histogram[k]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(
    training_docs: DataFrame, order: int, checkpoint: Materializer
) -> list[DataFrame]:
    """Return counts from unigrams up: raw at the highest order, continuation counts below it."""
    word_columns = [f"word_{position}" for position in range(order)]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 20):
            tokens, _ = tokenize_and_pad(block["text"], order)
            ngrams = np.lib.stride_tricks.sliding_window_view(
                tokens.view(np.int64), order
            )
            yield pa.record_batch(
                list(ngrams[ngrams[:, -1] != START].T), names=word_columns
            )

    ngrams = select_texts(training_docs).mapInArrow(
        extract_ngrams, ", ".join(f"{name} long" for name in word_columns)
    )
    counts = []
    for columns in (word_columns[start:] for start in range(order)):
        ngrams = checkpoint(ngrams.groupBy(*columns).count())
        keys = {
            "key": _key(columns),
            "context": _key(columns[:-1]),
            "suffix": _key(columns[1:]),
        }
        counts.append(ngrams.withColumns(keys).drop(*columns))
    return counts[::-1]


def _key(word_columns: list[str]) -> Column:
    return F.xxhash64(F.array(*word_columns))


def _counts_of_counts(ngrams: DataFrame) -> Counter:
    return Counter(dict(ngrams.groupBy(F.least("count", F.lit(5))).count().collect()))


def _context_sums(order_discounts: tuple[float, ...]) -> list[Column]:
    """Return aggregates for a context's total count and backoff weight (the discounted fraction)."""
    capped_count = F.least("count", F.lit(3))
    discounted_mass = sum(
        F.count_if(capped_count == k) * discount
        for k, discount in enumerate(order_discounts, 1)
    )
    return [
        F.sum("count").alias("total"),
        (discounted_mass / F.sum("count")).alias("backoff"),
    ]


def _discounted_probability(
    order_discounts: tuple[float, ...], total: Column
) -> Column:
    discount = F.element_at(
        F.lit(list(order_discounts)), F.least("count", F.lit(3)).cast("int")
    )
    return (F.col("count") - discount) / total


def _interpolate(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (`own`) to its lower-order term (`lower`)."""
    probability = F.col("own") + F.col("lower")
    log_gain = F.log(probability / F.col("lower"))
    return ngrams.select("key", probability.alias("chance"), log_gain.alias("weight"))
