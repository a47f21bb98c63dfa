"""Shared streaming utilities: the feed source, checkpoints and triggers.

Micro-batches are delivered at least once, and Spark commits a batch only after its handler
returns, so every handler must be idempotent. No watermark is set, because records that arrive
weeks late must still be processed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import feed
from ordermart.schemas import SOURCE_SCHEMAS
from ordermart.sources.files import HadoopFileSystem
from ordermart.sources.warehouse import Table, Warehouse

_NUM_SALT_BUCKETS = 32


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size limits and trigger interval.

    Without an `interval` such as '5 minutes', the query processes all available files and stops.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 << 30

    @property
    def limits(self) -> dict[str, int]:
        """The rate limit options for a file source."""
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes}


AVAILABLE_NOW = MicroBatchConfig()


def stream_feed(spark: SparkSession, path: str, config: MicroBatchConfig) -> DataFrame:
    """Stream the order feed with flattened headers and a `lane` salt column to spread duplicates."""
    fs = HadoopFileSystem(spark)
    # The file source accepts a single file only as a glob, so wrap the last character in brackets.
    pattern = f"{path[:-1]}[{path[-1]}]" if fs.is_file(fs.require(path)) else path
    reader = spark.readStream.schema(SOURCE_SCHEMAS["order_feed"]).options(
        **config.limits
    )
    salt = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), _NUM_SALT_BUCKETS
    )
    return feed.flatten(reader.parquet(pattern).withColumn("lane", salt))


def deduplicate_feed(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the feed by `feed_id`, returning that key and the given columns.

    Deduplicating within each salt bucket first avoids skew when one row has many duplicates.
    """
    projected_df = feed_df.select("feed_id", "lane", *columns)
    return (
        projected_df.dropDuplicates(["feed_id", "lane"])
        .dropDuplicates(["feed_id"])
        .drop("lane")
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    config: MicroBatchConfig,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the warehouse checkpoint stored under `name`."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_staged_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    config: MicroBatchConfig,
) -> StreamingQuery:
    """Start a query like `start`, staging each batch for handlers that read it several times.

    Each batch overwrites a staging table and is read back from it. State is therefore updated once
    per batch, and the handler's joins can use adaptive query execution, which stateful streams lack.
    """
    staging_table = Table(f"_batches/{name}", stream_df.schema.toDDL())

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite(staging_table, batch_df)
        process_batch(warehouse.read(staging_table), batch_id)

    return start(stream_df, warehouse, name, stage_and_process_batch, config)
