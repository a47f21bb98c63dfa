"""Perplexity filtering with a Kneser-Ney model of trusted text and per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import kneser_ney
from ordermart.llm.frames import (
    broadcast_if_small,
    scratch_tables,
    select_texts,
    uniform,
    sanitized_text,
    anti_join_ids,
)
from ordermart.session import materialize

TRAINING_BYTES = 12_000_000

# Maximum fraction of trusted texts used for training; the rest calibrate the thresholds.
TRAINING_FRACTION = 0.75

# Minimum number of held-out trusted texts needed for a language-specific quantile.
MIN_REFERENCE_TEXTS = 5

# Minimum distinct texts to use a language's own median, unless it has no held-out trusted text.
MIN_TEXTS_PER_LANGUAGE = 20


def classify_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    order: int = 3,
    quantile: float = 0.9,
    margin: float = 3.5,
    training_bytes: int = TRAINING_BYTES,
) -> DataFrame:
    """Return `doc_id`, `lang`, text `fingerprint`, `perplexity`, `threshold` and `kept` per row.

    `trusted_docs` has `text` and `lang` columns and may overlap with `docs`. The model is fitted on
    a deduplicated sample of about `training_bytes`, and the remaining trusted texts are held out.
    A language's threshold is `margin` times the `quantile` of its held-out perplexities; documents
    at or below it are kept. The model is stored in a sharded table, so the sample can be any size.

    A language with fewer than `MIN_REFERENCE_TEXTS` held-out trusted texts falls back to the global
    quantile. If it has at least `MIN_TEXTS_PER_LANGUAGE` distinct non-blank texts, their median is
    used when higher. That minimum is waived for a non-null language with no held-out trusted text,
    because the model cannot distinguish it from noise and could otherwise filter it out entirely.

    A null language forms its own group. Null or blank text is scored as empty, rejected, and
    excluded from the trusted set. If there is no trusted text, all non-blank documents are kept.
    Texts are never truncated. Each row gets its own result regardless of id, and identical texts
    get identical perplexities. Other columns are ignored.
    """
    fingerprint = F.xxhash64(sanitized_text()).alias("row_id")
    has_words = F.col("text").rlike(r"\S").alias("has_words")
    trusted_docs = trusted_docs.where(has_words)
    corpus = select_texts(docs, fingerprint, "doc_id", "lang")
    trusted_texts = select_texts(trusted_docs, fingerprint)
    size = F.octet_length("text").alias("size")
    with scratch_tables(docs.sparkSession) as store:
        doc_metadata = store(corpus.select("row_id", "doc_id", "lang", size, has_words))
        trusted_metadata = store(
            select_texts(trusted_docs, fingerprint, "lang")
            .select("row_id", "lang", size)
            .distinct()
        )
        sample_fraction = min(
            TRAINING_FRACTION, training_bytes / max(_total_size(trusted_metadata), 1)
        )
        is_training = uniform("row_id") < sample_fraction
        model = kneser_ney.fit(
            trusted_texts.where(is_training).distinct(), store, order
        )

        held_out, texts_to_score = trusted_metadata.where(~is_training), corpus.select(
            "row_id", "text"
        )
        external_held_out = store(
            held_out.drop("lang").join(doc_metadata, "row_id", "left_anti")
        )
        if external_size := _total_size(external_held_out):
            external_ids = broadcast_if_small(external_held_out.select("row_id"))
            texts_to_score = texts_to_score.union(
                trusted_texts.join(external_ids, "row_id", "left_semi").distinct()
            )
        scores = store(
            kneser_ney.compute_perplexities(
                texts_to_score, model, _total_size(doc_metadata) + external_size
            )
        )

        scored_docs = store(doc_metadata.join(scores, "row_id"))
        lang_quantiles = store(
            _quantiles_by_language(
                scored_docs, held_out.join(scores, "row_id"), quantile
            )
        )
        threshold = margin * F.col("quantile")
        return materialize(
            scored_docs.join(
                broadcast_if_small(lang_quantiles),
                F.col("lang").eqNullSafe(F.col("of")),
            ).select(
                "doc_id",
                "lang",
                F.col("row_id").alias("fingerprint"),
                "perplexity",
                threshold.alias("threshold"),
                (F.col("has_words") & (F.col("perplexity") <= threshold)).alias("kept"),
            )
        )


def filter_by_perplexity(
    docs: DataFrame, trusted_docs: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, unchanged."""
    classified = classify_quality(docs, trusted_docs, **options)
    # Include the id in the join key to avoid skew from large groups of duplicate texts.
    rejected_keys = classified.where("NOT kept").select(
        F.xxhash64("fingerprint", "lang", "doc_id")
    )
    return anti_join_ids(
        docs, rejected_keys, F.xxhash64(F.xxhash64(sanitized_text()), "lang", "doc_id")
    )


def _quantiles_by_language(
    scored_docs: DataFrame, reference_scores: DataFrame, quantile: float
) -> DataFrame:
    """Return the perplexity quantile for each language, with the language in column `of`.

    Log perplexities are rounded to three decimals to bound the distinct values held by the aggregate.
    """
    log_perplexity = F.round(F.log("perplexity"), 3)
    global_quantile = reference_scores.agg(
        F.percentile(log_perplexity, quantile)
    ).scalar()
    corpus_scores = scored_docs.select(
        "lang", "row_id", "has_words", log_perplexity.alias("own")
    )
    combined_scores = corpus_scores.distinct().unionByName(
        reference_scores.select("lang", log_perplexity.alias("trusted")),
        allowMissingColumns=True,
    )
    trusted_quantile = F.when(
        F.count("trusted") >= MIN_REFERENCE_TEXTS, F.percentile("trusted", quantile)
    ).alias("trusted")
    non_blank_score = F.when(F.col("has_words"), F.col("own"))
    lacks_reference = (F.count("lang") > 0) & (F.count("trusted") == 0)
    lang_median = F.when(
        lacks_reference | (F.count(non_blank_score) >= MIN_TEXTS_PER_LANGUAGE),
        F.median(non_blank_score),
    )
    # The last fallback, a small-sample median, applies only when no trusted text is held out at all.
    log_quantile = F.coalesce("trusted", F.greatest("attested", global_quantile), "own")
    return (
        combined_scores.groupBy(F.col("lang").alias("of"))
        .agg(
            trusted_quantile,
            lang_median.alias("attested"),
            F.median("own").alias("own"),
        )
        .select("of", F.exp(log_quantile).alias("quantile"))
    )


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0
