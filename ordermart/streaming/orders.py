"""Incrementally maintained views of the order feed. Each micro-batch writes only changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.dates import month_label, month_start, utc_day
from ordermart.functions.money import USD_AMOUNT_TYPE, USD_RATES, Rates
from ordermart.functions.text import or_unknown
from ordermart.operators import feed
from ordermart.operators.facts import DELIVERED
from ordermart.operators.merge import keep_last_by_key
from ordermart.session import materialize
from ordermart.sources.warehouse import (
    BATCH_ID_COLUMN,
    Table,
    Warehouse,
    get_month_partitions,
)
from ordermart.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    deduplicate_feed,
    start_staged_stream,
    stream_feed,
)

ORDER_STATES = Table(
    "order_states",
    """order_id STRING, feed_id BIGINT, updated_at TIMESTAMP, status STRING, customer_id STRING,
    copy_count BIGINT, first_batch_date DATE""",
    month_of="first_batch_date",
)
# Each order's contribution to the live report, stored so it can be retracted if the order is resent.
ORDER_REVENUE = Table(
    "order_revenue",
    f"order_id STRING, month DATE, revenue_usd {USD_AMOUNT_TYPE}",
    month_of="month",
)
# Order count and revenue deltas per micro-batch and month.
REVENUE_CHANGES = Table(
    "revenue_changes",
    f"{BATCH_ID_COLUMN} BIGINT, month DATE, order_count BIGINT, revenue_usd {USD_AMOUNT_TYPE}",
)
LIVE_MONTHLY_REVENUE = Table(
    "live_monthly_revenue",
    f"sales_month STRING, order_count BIGINT, total_revenue_usd {USD_AMOUNT_TYPE}",
)
# A redelivered row keeps its `batch_date`, so deduplication only needs that month's partition.
STATUS_UPDATES = Table(
    "status_updates",
    f"feed_id BIGINT, batch_date DATE, day DATE, channel STRING, status STRING, {BATCH_ID_COLUMN} BIGINT",
    month_of="batch_date",
)
STATUS_WINDOWS = Table(
    "status_windows",
    f"window_start DATE, channel STRING, status STRING, update_count BIGINT, {BATCH_ID_COLUMN} BIGINT",
)


def track_order_states(
    warehouse: Warehouse, feed_path: str, config: MicroBatchConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each order's latest state into `order_states`.

    Stale records count toward `copy_count` but never overwrite a newer state.
    """
    feed_df = stream_feed(warehouse.spark, feed_path, config).where(
        "order_id IS NOT NULL"
    )
    states_df = keep_last_by_key(
        deduplicate_feed(
            feed_df, "order_id", "updated_at", "status", "customer_id", "batch_date"
        ),
        "order_id",
        feed.UPDATE_ORDER,
        F.count("*").alias("copy_count"),
        F.min("batch_date").alias("first_batch_date"),
    ).drop("batch_date")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(ORDER_STATES, batch_df, batch_df.select("order_id"))

    return start_staged_stream(
        states_df, warehouse, ORDER_STATES.name, process_batch, config
    )


def track_monthly_revenue(
    warehouse: Warehouse,
    feed_path: str,
    config: MicroBatchConfig = AVAILABLE_NOW,
    rates: Rates = USD_RATES,
) -> StreamingQuery:
    """Maintain monthly delivered revenue in `live_monthly_revenue` from each order's latest record."""
    is_revenue_eligible = (F.col("status") == DELIVERED) & (F.col("line_count") > 0)
    contributions_df = feed.with_totals(
        stream_feed(warehouse.spark, feed_path, config), rates
    ).select(
        "order_id",
        "feed_id",
        month_start("order_date_key").alias("month"),
        F.when(is_revenue_eligible, F.col("revenue_usd")).alias("revenue_usd"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select("order_id")
        revenue_df = batch_df.where("revenue_usd IS NOT NULL")
        retractions_df = warehouse.read(ORDER_REVENUE).join(
            keys_df, "order_id", "left_semi"
        )
        deltas_df = revenue_df.selectExpr(
            "month", "1 AS order_count", "revenue_usd"
        ).union(retractions_df.selectExpr("month", "-1", "-revenue_usd"))
        # Deltas depend on the old contributions, so write them first and never overwrite on replay.
        monthly_deltas_df = _aggregate_by_month(deltas_df).withColumn(
            BATCH_ID_COLUMN, F.lit(batch_id)
        )
        warehouse.append_new(
            REVENUE_CHANGES, monthly_deltas_df.coalesce(1), [BATCH_ID_COLUMN]
        )
        warehouse.replace(ORDER_REVENUE, revenue_df, keys_df)
        monthly_totals_df = _aggregate_by_month(warehouse.read(REVENUE_CHANGES)).where(
            "order_count > 0"
        )
        report_df = monthly_totals_df.withColumn("month", month_label("month"))
        warehouse.overwrite(
            LIVE_MONTHLY_REVENUE, report_df.toDF(*LIVE_MONTHLY_REVENUE.schema.names)
        )

    latest_df = feed.latest_orders(contributions_df).drop("feed_id")
    return start_staged_stream(
        latest_df, warehouse, LIVE_MONTHLY_REVENUE.name, process_batch, config
    )


def count_status_windows(
    warehouse: Warehouse,
    feed_path: str,
    config: MicroBatchConfig = AVAILABLE_NOW,
    window_days: int = 7,
) -> StreamingQuery:
    """Count order updates by channel and status in `status_windows`. Windows slide by one UTC day."""
    key_columns = ["window_start", "channel", "status"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = feed.drop_redeliveries(batch_df).withColumn(
            BATCH_ID_COLUMN, F.lit(batch_id)
        )
        warehouse.append_new(STATUS_UPDATES, deduplicated_df, ["feed_id"])
        is_current_batch = F.col(BATCH_ID_COLUMN) == batch_id
        window_starts = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
        batch_counts_df = materialize(
            warehouse.read(
                STATUS_UPDATES, get_month_partitions(STATUS_UPDATES, batch_df)
            )
            .where(is_current_batch)
            .withColumn("window_start", window_starts)
            .groupBy(*key_columns, BATCH_ID_COLUMN)
            .agg(F.count("*").alias("update_count"))
        )
        existing_counts_df = warehouse.read(STATUS_WINDOWS).join(
            batch_counts_df, key_columns, "left_semi"
        )
        if existing_counts_df.where(is_current_batch).isEmpty():
            totals_df = (
                existing_counts_df.unionByName(batch_counts_df)
                .groupBy(*key_columns)
                .agg(
                    F.sum("update_count").alias("update_count"),
                    F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
                )
            )
            warehouse.replace(
                STATUS_WINDOWS,
                materialize(totals_df),
                batch_counts_df.select(*key_columns),
            )

    updates_df = feed.changes_since(
        stream_feed(warehouse.spark, feed_path, config), None
    ).select(
        "feed_id",
        "batch_date",
        utc_day("updated_at").alias("day"),
        *(or_unknown(name).alias(name) for name in ("channel", "status")),
    )
    return start_staged_stream(
        updates_df, warehouse, STATUS_WINDOWS.name, process_batch, config
    )


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("month").agg(
        *(F.sum(n).alias(n) for n in ("order_count", "revenue_usd"))
    )
