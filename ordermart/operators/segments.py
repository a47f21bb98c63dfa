"""Segment analytics from customer history: point-in-time revenue, migrations and headcounts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import calendar_parts, month_start, utc_day
from ordermart.functions.text import or_unknown
from ordermart.operators import customers
from ordermart.operators.facts import filter_dated
from ordermart.operators.ordered import OrderedGroups, previous
from ordermart.operators.reports import revenue, sum_by_segment_channel
from ordermart.session import materialize


def revenue_at_sale_time(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return revenue by channel and customer segment as of the order date."""
    daily_totals = facts.groupBy("customer_id", "order_date_key", "channel").agg(
        revenue()
    )
    return sum_by_segment_channel(customers.join_versions(daily_totals, versions))


def revenue_by_geography(enriched_facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return version counts per location, with revenue by historical and current customer location.

    Facts with no matching version are grouped under a null-location row, which is always present.
    """
    location_cols = ["region", "country", "city"]
    totals = materialize(
        enriched_facts.groupBy("customer_id", "customer_key").agg(revenue())
    )
    historical = totals.join(versions, "customer_key", "left")
    current = totals.join(customers.current(versions), "customer_id", "left")
    metric_dfs = [
        versions.select(*location_cols, F.lit(1).alias("version_count"), "is_current"),
        historical.select(*location_cols, F.col("revenue").alias("historical_revenue")),
        current.select(*location_cols, F.col("revenue").alias("current_revenue")),
        versions.sparkSession.range(1).select(F.lit(0).alias("version_count")),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs)
        .groupBy(*location_cols)
        .agg(
            F.sum("version_count").alias("version_count"),
            F.count_if(F.col("is_current") == 1).alias("current_customers"),
            money.or_zero(F.sum("historical_revenue")).alias("historical_revenue"),
            money.or_zero(F.sum("current_revenue")).alias("current_revenue"),
        )
    )


def restate_segment_revenue(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare quarterly revenue by segment as of the order date with revenue by current segment."""
    daily_totals = (
        filter_dated(facts).groupBy("customer_id", "order_date_key").agg(revenue())
    )
    current = customers.current(versions).select(
        "customer_id", F.col("segment").alias("today")
    )
    attributions = F.array(
        F.struct(
            or_unknown("segment").alias("segment"), F.lit(True).alias("historical")
        ),
        F.struct(
            or_unknown("today").alias("segment"), F.lit(False).alias("historical")
        ),
    )
    is_historical = F.col("historical")
    amount = F.col("revenue")
    return (
        customers.join_versions(daily_totals, versions)
        .join(current, "customer_id", "left")
        .withColumns(calendar_parts("order_date_key"))
        .select("year", "quarter", amount, F.inline(attributions))
        .groupBy("year", "quarter", "segment")
        .agg(
            money.or_zero(F.sum(F.when(is_historical, amount))).alias(
                "historical_revenue"
            ),
            money.or_zero(F.sum(F.when(~is_historical, amount))).alias(
                "current_revenue"
            ),
        )
    )


def count_segment_migrations(orders: DataFrame) -> DataFrame:
    """Count segment migrations per year, with the average days spent in the previous version."""
    version_starts = customers.version_starts(orders).withColumn(
        "day", utc_day("started_at")
    )
    versions = OrderedGroups.of(
        version_starts, ["customer_id"], customers.VERSION_ORDER
    )
    transitions = versions.scan(before=previous(F.struct("segment", "day"))).rows
    return (
        transitions.where("segment != before.segment")
        .groupBy(
            F.year("day").alias("year"),
            F.col("before.segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.avg(F.datediff("day", "before.day")).alias("avg_days_before"),
        )
    )


def monthly_headcount(orders: DataFrame) -> DataFrame:
    """Count customers per segment at each month end, through the month of the latest order.

    Uses a running sum of segment entries and exits to avoid expanding every customer by month.
    In both windows, each partition has at most one row per month.
    """
    month = F.col("month")
    month_end_state = (
        customers.version_starts(orders)
        .groupBy("customer_id", month_start(utc_day("started_at")).alias("month"))
        .agg(F.max(F.struct(*customers.VERSION_ORDER))["segment"].alias("joined"))
        .withColumn(
            "left",
            F.lag("joined").over(Window.partitionBy("customer_id").orderBy(month)),
        )
    )
    net_change = (
        month_end_state.select(
            month, F.expr("stack(2, joined, 1, left, -1) AS (segment, step)")
        )
        .where("segment IS NOT NULL")
        .groupBy("segment", month)
        .agg(F.sum("step").alias("step"))
    )
    segment_window = Window.partitionBy("segment").orderBy(month)
    last_month = orders.agg(month_start(utc_day(F.max("order_date")))).scalar()
    headcounts = net_change.withColumns(
        {
            "customer_count": F.sum("step").over(segment_window),
            "until": F.add_months(F.lead(month).over(segment_window), -1),
        }
    ).withColumn("until", F.coalesce("until", last_month))
    return (
        headcounts.where("customer_count > 0")
        .withColumn(
            "month", F.explode(F.sequence(month, "until", F.expr("INTERVAL 1 MONTH")))
        )
        .select(F.last_day(month).alias("month_end"), "segment", "customer_count")
    )
