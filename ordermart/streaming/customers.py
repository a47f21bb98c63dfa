"""Streaming jobs that track customer segment history and validate feed orders against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart import star
from ordermart.functions.dates import utc_day
from ordermart.operators import customers, feed
from ordermart.operators.skew import salted_join
from ordermart.session import materialize
from ordermart.sources.warehouse import Table, Warehouse
from ordermart.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    start_staged_stream,
    stream_feed,
)

# A late-arriving order can split a version. Observations are kept to find when the old segment resumed.
SEGMENT_OBSERVATIONS = Table(
    "segment_observations",
    "feed_id BIGINT, customer_id STRING, segment STRING, order_date TIMESTAMP",
    month_of="order_date",
)
SEGMENT_HISTORY = Table(
    "segment_history",
    """customer_id STRING, version_no BIGINT, segment STRING, effective_date DATE,
    expiration_date DATE, is_current INT""",
    month_of="effective_date",
)
SEGMENT_CHECKS = Table(
    "segment_checks",
    """feed_id BIGINT, order_id STRING, customer_id STRING, feed_segment STRING,
    stored_segment STRING, differs BOOLEAN, batch_date DATE""",
    month_of="batch_date",
)


def track_segment_history(
    warehouse: Warehouse, feed_path: str, config: MicroBatchConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `segment_history` as an SCD Type 2 table, regardless of how late orders arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.append_new(
            SEGMENT_OBSERVATIONS, feed.drop_redeliveries(batch_df), ["feed_id"]
        )
        customer_ids_df = batch_df.select("customer_id").distinct()
        stored_df = warehouse.read(SEGMENT_OBSERVATIONS)
        affected_df = materialize(
            salted_join(
                stored_df, customer_ids_df, ["customer_id"], "feed_id", "left_semi"
            )
        )
        history_df = customers.change_history(affected_df, ["segment"], "feed_id").drop(
            "order_count"
        )
        # New observations never reduce the version count, so upserting changed versions is enough.
        previous_history_df = warehouse.read(SEGMENT_HISTORY).join(
            customer_ids_df, "customer_id", "left_semi"
        )
        changed_df = materialize(history_df.subtract(previous_history_df))
        warehouse.replace(
            SEGMENT_HISTORY, changed_df, changed_df.select("customer_id", "version_no")
        )

    feed_df = stream_feed(warehouse.spark, feed_path, config)
    observations_df = customers.extract_observations(feed_df, ["segment"], "feed_id")
    return start_staged_stream(
        observations_df, warehouse, SEGMENT_HISTORY.name, process_batch, config
    )


def check_segments(
    warehouse: Warehouse,
    feed_path: str,
    config: MicroBatchConfig = AVAILABLE_NOW,
    versions: DataFrame | None = None,
) -> StreamingQuery:
    """Append each feed row to `segment_checks`, with the stored segment as of its order date.

    Segments are looked up in `versions` if given, otherwise in the warehouse's customer dimension.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_df = warehouse.read(star.DIM_CUSTOMER) if versions is None else versions
        enriched_df = customers.with_version(
            feed.drop_redeliveries(batch_df), history_df, ["segment"], "feed_id"
        )
        checks_df = enriched_df.withColumnsRenamed(
            {"customer_segment": "feed_segment", "segment": "stored_segment"}
        ).withColumn(
            "differs", F.expr("coalesce(feed_segment != stored_segment, false)")
        )
        output_df = materialize(SEGMENT_CHECKS.declared_part(checks_df))
        warehouse.append_new(SEGMENT_CHECKS, output_df, ["feed_id"])

    orders_df = stream_feed(warehouse.spark, feed_path, config).select(
        *("feed_id", "batch_date", "order_id", "customer_id", "customer_segment"),
        utc_day("order_date").alias("order_date_key"),
    )
    return start_staged_stream(
        orders_df, warehouse, SEGMENT_CHECKS.name, process_batch, config
    )
