"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`; labels and the benchmark
are read from the tables in `sf_dir`. All stages but the last only filter rows and preserve the
input schema. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import (
    bpe,
    decontamination,
    jaccard_join,
    quality_classifier,
    queries,
    toxicity,
)
from ordermart.llm.frames import scratch_tables
from ordermart.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those with far higher perplexity than trusted text in their language.

    Each row is scored on its text and language, even if its id is null or duplicated.
    """
    return quality_classifier.filter_by_perplexity(
        docs, queries.read_trusted_documents(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Each row is scored on its text only; null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows with no words or a null id are all kept. For duplicate ids, the longest text is kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item and all rows sharing their id. Null texts are kept."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and the `decoded` text for each row. Null text yields no tokens."""
    return bpe.encode(docs, queries.load_word_vocabulary(), with_decoded=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet.

    The result is written to `out_dir`, which must not exist and defaults to a new path in the
    shared scratch directory. Intermediate tables are deleted at the end.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_path = out_dir or new_scratch_path(spark)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as write_scratch:
        for stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
