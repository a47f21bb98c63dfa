"""Data quality monitoring for each daily batch of the order feed.

A redelivered row keeps its `batch_date`, so deduplication only needs the stored partition for
that month. The job holds no streaming state that grows over time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import feed, quality
from ordermart.session import materialize, run_concurrently
from ordermart.sources.warehouse import Table, Warehouse, get_month_partitions
from ordermart.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    start_staged_stream,
    stream_feed,
)

FEED_RECEIPTS = Table(
    "feed_receipts",
    "feed_id BIGINT, batch_date DATE, order_id STRING, line_count BIGINT",
    month_of="batch_date",
)
FEED_ISSUES = Table(
    "feed_issues",
    """rule STRING, feed_id BIGINT, line_pos INT, batch_date DATE, order_id STRING,
    product_id STRING, detail STRING""",
    month_of="batch_date",
)
FEED_QUALITY = Table(
    "feed_quality",
    """batch_date DATE, copy_count BIGINT, null_id_count BIGINT, line_count BIGINT,
    casing_drift BIGINT, missing_price BIGINT""",
)


def monitor_quality(
    warehouse: Warehouse, feed_path: str, config: MicroBatchConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Log each issue once in `feed_issues` and maintain daily counts in `feed_quality`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = feed.drop_redeliveries(batch_df)
        receipts_df = deduplicated_df.withColumn(
            "line_count", F.zeroifnull(F.array_size("line_items"))
        )
        lines_df = feed.explode_lines(deduplicated_df).withColumn(
            "price_given", F.isnotnull("unit_price")
        )
        issues_df = quality.line_issues(lines_df, ["feed_id", "line_pos", "batch_date"])
        months, *_ = run_concurrently(
            warehouse.spark,
            lambda: get_month_partitions(FEED_RECEIPTS, batch_df),
            lambda: warehouse.append_new(
                FEED_RECEIPTS, receipts_df.drop("line_items"), ["feed_id"]
            ),
            lambda: warehouse.append_new(
                FEED_ISSUES, issues_df, ["feed_id", "line_pos", "rule"]
            ),
        )
        daily_counts_df = materialize(
            compute_daily_counts(
                warehouse.read(FEED_RECEIPTS, months),
                warehouse.read(FEED_ISSUES, months),
            )
        )
        warehouse.replace(
            FEED_QUALITY, daily_counts_df, daily_counts_df.select("batch_date")
        )

    feed_df = stream_feed(warehouse.spark, feed_path, config)
    orders_df = feed_df.select("feed_id", "batch_date", "order_id", "line_items")
    return start_staged_stream(
        orders_df, warehouse, FEED_QUALITY.name, process_batch, config
    )


def compute_daily_counts(receipts_df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Count received records and data quality issues per batch date."""
    record_counts_df = receipts_df.groupBy("batch_date").agg(
        F.count("*").alias("copy_count"),
        F.count_if(F.isnull("order_id")).alias("null_id_count"),
        F.sum("line_count").alias("line_count"),
    )
    rules = ["casing_drift", "missing_price"]
    issue_counts_df = issues_df.groupBy("batch_date").agg(
        *(F.count_if(F.col("rule") == rule).alias(rule) for rule in rules)
    )
    return record_counts_df.join(issue_counts_df, "batch_date", "left").fillna(0, rules)
