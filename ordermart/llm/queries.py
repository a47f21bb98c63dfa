"""Queries that apply the corpus operators to a data directory, as functions of (spark, data_dir).

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a
subset of the documents, and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licenses,
    lm_scoring,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)
from ordermart.llm.frames import broadcast_if_small
from ordermart.llm.sentence_svm import SentenceSVM
from ordermart.session import configure

N_SHARDS = 8
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the word-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def read_labelled_documents(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return `doc_id`, `text`, `lang` and `label_col` for documents with a non-null label."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", label_col).dropna()
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return documents.join(broadcast_if_small(labels), "doc_id")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    return read_labelled_documents(spark, data_dir, "quality").where("quality = 1")


def fold_index() -> Column:
    """Return the document's fold index (0 to 4), or -1 if `doc_id` is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(-1))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SentenceSVM:
    """Fit the toxicity model on the labelled documents, holding out fold 0."""
    return toxicity.fit_toxicity(
        read_labelled_documents(spark, data_dir, "toxic").where(fold_index() != 0)
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model of the trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    trusted_docs = read_trusted_documents(spark, data_dir)
    return quality_classifier.classify_quality(documents, trusted_docs).drop(
        "fingerprint"
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.9 on three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join.find_jaccard_components(documents, width=3, threshold=0.9)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching items."""
    documents, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark_items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `held_out` marks the fold excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(spark, data_dir)
    scored_docs = toxicity.score_toxicity(documents, model)
    return scored_docs.select(
        "doc_id", (fold_index() == 0).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing and unigram log probabilities, holding out fold 1."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = fold_index() == 1
    training_docs = documents.where(~is_held_out)
    unigram_scores = lm_scoring.score_with_unigrams(documents, training_docs)
    mixing_scores = lm_scoring.score_with_mixing_model(
        documents, lm_scoring.fit_mixing_model(training_docs)
    )
    return mixing_scores.join(unigram_scores, "row_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with a checksum of each text."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return sharding.assign_shards(
        manifest, N_SHARDS, F.col("key"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(
        documents, load_word_vocabulary(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and quality rule results.

    `base_failed` flags the two most severe failures: fewer than 20 words, or over 30% repeated words.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and detected licenses."""
    findings = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return findings.withColumn("licenses", F.array_join("licenses", ","))
