"""Toxicity scoring with a string-kernel SVM; see `sentence_svm`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import sentence_svm
from ordermart.llm.blocks import iter_text_blocks
from ordermart.llm.frames import (
    select_texts,
    uniform,
    limit_arrow_batch_size,
    sanitized_text,
)
from ordermart.llm.sentence_svm import SentenceSVM, SentenceBudget
from ordermart.llm.string_kernel import LandmarkIndex

TRAINING_BYTES = 10_000_000
TOXIC_SHARE = 0.25
LANDMARKS = 512
DEFAULT_SENTENCE_BUDGET = SentenceBudget()

# Maps SVM margins of +1 and -1 to scores of about 0.98 and 0.02.
SIGMOID_STEEPNESS = 4.0
BLOCK_BYTES = 12 << 20


def fit_toxicity(
    labelled_df: DataFrame,
    training_bytes: int = TRAINING_BYTES,
    n_landmarks: int = LANDMARKS,
    budget: SentenceBudget = DEFAULT_SENTENCE_BUDGET,
) -> SentenceSVM:
    """Train a classifier on `text` (a sentence or whole document) and `toxic` (0 or 1) columns.

    Training uses a deduplicated sample of about `training_bytes`, a quarter of it toxic. Rows with
    a null in either column are ignored, as are texts larger than `training_bytes`. A text with
    conflicting labels counts as toxic. If either class is missing, the model always predicts clean.

    `budget` limits the sampled sentences used for training. The default is 2,000 toxic sentences
    (at most 6 and always at least 1 per trigger word) and up to 4,500 clean ones. The most frequent
    trigger words make up half of the `n_landmarks` landmarks, and others are detected by similarity
    to them. If the data contains many unrelated toxic terms, increase `budget`, `n_landmarks` and
    `training_bytes` together.
    """
    if min(budget) < 1:
        raise ValueError(f"Every part of the budget must be at least 1: {budget}")
    texts_df = select_texts(
        labelled_df.dropna(subset=["text", "toxic"]), F.col("toxic").cast("boolean")
    )
    texts_df = texts_df.where(F.octet_length("text") <= training_bytes)
    bytes_by_label = dict(
        texts_df.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    rate_per_byte = F.when(
        F.col("toxic"), TOXIC_SHARE / bytes_by_label.get(True, 1)
    ).otherwise((1 - TOXIC_SHARE) / bytes_by_label.get(False, 1))
    sampled_df = texts_df.where(uniform("text") < rate_per_byte * training_bytes)
    sample = (
        sampled_df.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("text")
    )
    is_toxic = sample["toxic"].to_numpy()
    return sentence_svm.train(
        sample["text"].combine_chunks(), is_toxic, n_landmarks, budget
    )


def toxicity_score(model: SentenceSVM) -> Column:
    """Score the `text` column from 0 to 1 based on its most toxic sentences.

    Scores of 0.5 or higher are toxic. Null texts are treated as empty and score near 0. Long texts
    are not truncated.
    """

    @F.arrow_udf("double")
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        landmarks = LandmarkIndex(model.landmarks)
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            margins = sentence_svm.compute_text_margins(block["text"], model, landmarks)
            yield pa.array(0.5 + 0.5 * np.tanh(SIGMOID_STEEPNESS / 2 * margins))

    return score(sanitized_text())


def score_toxicity(docs_df: DataFrame, model: SentenceSVM) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5, else 0) per row.

    Each row is scored independently from its text, so null and duplicate IDs pass through and
    other columns are ignored. No shuffle is required.
    """
    scored_df = select_texts(docs_df, "doc_id").select(
        "doc_id", toxicity_score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs_df: DataFrame, model: SentenceSVM) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, unchanged."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.where(toxicity_score(model) < 0.5)
