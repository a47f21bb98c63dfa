"""Streaming ingestion of JSON export files from a landing directory into the warehouse."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermart import star
from ordermart.jobs import load
from ordermart.operators import exports
from ordermart.session import run_concurrently
from ordermart.sources.export_files import (
    read_empty_documents,
    stream_documents,
    with_part_index,
)
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import AVAILABLE_NOW, MicroBatchConfig, start

# Unlike the batch load's log tables, these retain entries from every micro-batch.
STREAM_REJECTED_EXPORTS = replace(star.REJECTED_EXPORTS, name="stream_rejected_exports")
STREAM_DQ_ISSUES = replace(star.DQ_ISSUES, name="stream_dq_issues")
STREAM_STALE_EXPORT_COPIES = replace(
    star.STALE_EXPORT_COPIES, name="stream_stale_export_copies"
)
# Empty files never appear in a micro-batch, so they are logged under this batch ID at each startup.
NO_BATCH = -1


def load_exports(
    warehouse: Warehouse,
    landing_dir: str,
    config: MicroBatchConfig = AVAILABLE_NOW,
    rules: load.LoadRules = load.DEFAULT_LOAD_RULES,
) -> StreamingQuery:
    """Ingest new files using the batch load logic. Late-arriving files never overwrite newer data."""
    spark = warehouse.spark

    def log_rejected(parsed_df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_batch(
            STREAM_REJECTED_EXPORTS,
            exports.rejected(parsed_df).hint("rebalance"),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = load.parse_and_materialize(with_part_index(batch_df))
        log_stale = partial(
            warehouse.overwrite_batch, STREAM_STALE_EXPORT_COPIES, batch_id=batch_id
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: load.store_documents(warehouse, parsed_df, rules, log_stale),
            lambda: warehouse.overwrite_batch(
                STREAM_DQ_ISSUES, load.find_quality_issues(parsed_df), batch_id
            ),
            lambda: log_rejected(parsed_df, batch_id),
        )

    documents_df = stream_documents(
        spark, landing_dir, rules.numbering, **config.limits
    )
    log_rejected(
        exports.parse(read_empty_documents(spark, landing_dir, rules.numbering)),
        NO_BATCH,
    )
    return start(documents_df, warehouse, "export_load", process_batch, config)
