"""DataFrame helpers shared by the operators: text selection, scratch tables and ID joins."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import skew
from ordermart.session import configure, get_shared_dir
from ordermart.sources.files import HadoopFileSystem

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def row_id() -> Column:
    """Return the document key: `doc_id`, or a hash of the text if `doc_id` is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(sanitized_text()))


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and the full sanitized text, and cap Arrow batches for Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*columns, sanitized_text().alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle long texts, unless it is already configured."""
    if configure(spark).conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return skew.broadcast_if_few(df, df.count())


def semi_join_ids(docs: DataFrame, ids: DataFrame, join_key: Column) -> DataFrame:
    """Return the rows of `docs` whose `join_key` is in the single-column DataFrame `ids`."""
    return _join_ids(docs, ids, join_key, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame, join_key: Column) -> DataFrame:
    """Return the rows of `docs` whose `join_key` is not in the single-column DataFrame `ids`."""
    return _join_ids(docs, ids, join_key, "left_anti")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to the shared directory and reads it back.

    A checkpoint survives executor loss, so its upstream shuffle files are cleaned up immediately.
    The tables are deleted when the context exits; use `materialize` for results needed afterwards.
    """
    with HadoopFileSystem(spark).working_folder(get_shared_dir(spark)) as scratch_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
            try:
                df.write.option("compression", "zstd").parquet(path)
            finally:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def _join_ids(docs: DataFrame, ids: DataFrame, join_key: Column, how: str) -> DataFrame:
    lookup = broadcast_if_small(ids.toDF("listed_id"))
    return docs.join(lookup, join_key == lookup["listed_id"], how)
