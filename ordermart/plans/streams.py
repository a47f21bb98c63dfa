"""Streaming queries that process all available order feed data and return the stored result.

When rerun with the same `out_dir`, a query resumes from its checkpoint and reads only new files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.customers import effective_versions
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import materialize
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import BATCH_ID_COLUMN, Table, Warehouse
from ordermart.streaming import customers, orders, quality


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return delivered revenue per month.

    An order's previous contribution is retracted when it is resent, returned or re-dated.
    """
    source = SourceTables(spark, data_dir)
    report_df = _run_stream_to_completion(
        source, orders.track_monthly_revenue, orders.LIVE_MONTHLY_REVENUE, out_dir
    )
    return cast_decimals_to_double(report_df)


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each order's latest state. Stale or duplicate records never overwrite it."""
    source = SourceTables(spark, data_dir)
    return _run_stream_to_completion(
        source, orders.track_order_states, orders.ORDER_STATES, out_dir
    )


def stream_status_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count order updates by channel and status over seven-day sliding windows."""
    source = SourceTables(spark, data_dir)
    counts_df = _run_stream_to_completion(
        source, orders.count_status_windows, orders.STATUS_WINDOWS, out_dir
    )
    return counts_df.drop(BATCH_ID_COLUMN)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the records, line items and data quality issues in each daily batch."""
    source = SourceTables(spark, data_dir)
    return _run_stream_to_completion(
        source, quality.monitor_quality, quality.FEED_QUALITY, out_dir
    )


def stream_customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return customer segment history. Late-arriving orders split existing validity intervals."""
    source = SourceTables(spark, data_dir)
    return _run_stream_to_completion(
        source, customers.track_segment_history, customers.SEGMENT_HISTORY, out_dir
    )


def stream_segment_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each feed record with the segment as of its order date, based on stored orders."""
    source = SourceTables(spark, data_dir)
    start_query = partial(
        customers.check_segments,
        versions=materialize(effective_versions(source.headers)),
    )
    return _run_stream_to_completion(
        source, start_query, customers.SEGMENT_CHECKS, out_dir
    ).drop("batch_date")


def _run_stream_to_completion(
    source: SourceTables,
    start_query: Callable[[Warehouse, str], StreamingQuery],
    result_table: Table,
    out_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse(source.spark, out_dir)
    start_query(warehouse, source.path("order_feed")).awaitTermination()
    return warehouse.read(result_table)
