"""Document scoring with a context-mixing language model and a unigram baseline.

Both models lowercase ASCII letters, count end-of-text as an extra symbol, and collect counts from
every training text. Both scoring functions treat null text as empty, never truncate texts,
aggregate rows that share a `doc_id` into one document, and key rows with a null id by their text.
Other columns are ignored. Scores remain finite when the training set is empty.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import context_mixing, context_table
from ordermart.llm.blocks import hash_strings, split_words, iter_text_blocks
from ordermart.llm.count_join import sum_weights
from ordermart.llm.frames import row_id, scratch_tables, select_texts, uniform
from ordermart.session import materialize

BLOCK_BYTES = 12 << 20

END_KEY = np.uint64(0)


class MixingModel(NamedTuple):
    """Logits for all contexts, the initial mixer state for each text, and a frequent n-gram cache."""

    table: context_table.ContextTable
    mixer: context_mixing.Mixer
    prepared: context_mixing.GramCache = context_mixing.EMPTY_GRAM_CACHE


def fit_mixing_model(training_docs: DataFrame) -> MixingModel:
    """Count contexts and fit the mixer's initial weights on all training texts.

    Fitting excludes each byte's own count (leave-one-out) so the mixer does not overfit to rare
    contexts. Counts are kept for every context, in a sharded table that grows with the corpus.
    """
    with scratch_tables(training_docs.sparkSession) as store:
        counts = context_table.count(select_texts(training_docs), store)
        leave_one_out_table = context_table.logit_table(counts, left_out=1)
        mixer = context_table.fit_mixer(counts, leave_one_out_table, store)
        table = context_table.logit_table(counts)
        return MixingModel(
            table, mixer, context_table.cache_frequent_grams(counts, table, store)
        )


def score_with_mixing_model(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each document's `row_id`, `doc_id`, `bits_per_byte` and `score` (log10 probability)."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")
    texts = select_texts(
        docs, row_id().alias("row_id"), F.col("doc_id").cast("long"), size
    )
    return (
        context_table.code_lengths(texts, model.table, model.mixer, model.prepared)
        .groupBy("row_id", "doc_id")
        .agg(
            (F.sum("bits") / F.sum("size")).alias("bits_per_byte"),
            (F.sum("bits") * -math.log10(2)).alias("score"),
        )
    )


def score_with_unigrams(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and `base_score` (log10 probability) per `row_id`.

    Uses additive smoothing: a token seen c times among N training tokens with vocabulary size V has
    probability (c + 0.5) / (N + 0.5 (V + 1)). The vocabulary is kept in a sharded table.
    """
    texts = select_texts(docs, row_id().alias("row_id"))
    with scratch_tables(docs.sparkSession) as store:
        partial_counts = select_texts(training_docs).mapInArrow(
            _count_words, "key long, count long"
        )
        counts = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
        total_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        oov_log_prob = math.log10(0.5 / (total_tokens + 0.5 * (vocab_size + 1)))
        token_weights = counts.select(
            "key", F.log10(2 * F.col("count") + 1).alias("weight")
        )
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return materialize(
            sum_weights(texts, token_weights, _word_occurrences, text_bytes).select(
                "row_id",
                "n_tokens",
                F.col("n_found").alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                (F.col("weight") + F.col("n_tokens") * oov_log_prob).alias(
                    "base_score"
                ),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        words = split_words(pc.ascii_lower(block["text"]))
        keys = np.append(hash_strings(words.distinct), END_KEY).view(np.int64)
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.distinct)), len(block)
        )
        yield pa.record_batch({"key": keys[counts > 0], "count": counts[counts > 0]})


def _word_occurrences(
    block_texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(block_texts))
    row_indices = np.append(words.rows, np.arange(len(block_texts), dtype=np.int32))
    keys = np.append(words.hashes(), np.full(len(block_texts), END_KEY))
    return np.bincount(row_indices), row_indices, keys
