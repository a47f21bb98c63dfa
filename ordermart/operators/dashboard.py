"""Dashboard KPIs and chart data, derived from the published reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.text import UNKNOWN, non_empty_or, is_non_empty
from ordermart.operators.ranking import number_rows, top_n
from ordermart.operators.reports import PUBLISHED_REPORTS, Reports, stack_reports
from ordermart.session import materialize

TOP_SIZE = 10
EMPTY_PLACEHOLDER = "—"
# Totals within half a cent of each other are treated as equal at display precision.
TOLERANCE = 0.005


def best_products(product_report: DataFrame, limit: int = TOP_SIZE) -> DataFrame:
    """Return the top products by revenue, with bar chart labels."""
    return top_n(product_report, "revenue", "product_id", limit).select(
        "position",
        "product_id",
        "product_name",
        "revenue",
        money.dollar_label("revenue").alias("revenue_label"),
        money.format_percent("pct_share").alias("share_label"),
    )


def best_customers(customer_report: DataFrame, limit: int = TOP_SIZE) -> DataFrame:
    """Return the top customers by revenue, limited by row count rather than rank."""
    top_customers = top_n(customer_report, "total_revenue", "customer_id", limit)
    return top_customers.select("position", "customer_id", "full_name", "total_revenue")


def valid_customers(customer_report: DataFrame) -> DataFrame:
    """Return customers that have an ID or name, and positive revenue or at least one order."""
    return customer_report.where(_has_id_or_name()).where(
        "total_revenue > 0 OR order_count > 0"
    )


def leaderboard(customer_report: DataFrame) -> DataFrame:
    """Sort valid customers by descending revenue, labelled with their rank among all customers."""
    name = non_empty_or("full_name", "customer_id")
    rank = F.coalesce("revenue_rank", F.lit(1))
    return (
        valid_customers(customer_report)
        .orderBy(F.desc("total_revenue"), "customer_id")
        .select(
            "customer_id",
            F.concat(F.lit("#"), rank, F.lit(" "), name).alias("label"),
            "order_count",
            "total_revenue",
            money.dollar_label("total_revenue").alias("revenue_label"),
        )
    )


def segment_totals(segment_report: DataFrame) -> DataFrame:
    """Sum revenue per segment across channels, grouping null or empty segments as 'Unknown'."""
    segment = non_empty_or("segment", F.lit(UNKNOWN)).alias("segment")
    return segment_report.groupBy(segment).agg(F.sum("revenue").alias("revenue"))


def segment_channel_grid(segment_report: DataFrame) -> DataFrame:
    """Build a zero-filled grid of all non-empty segments and channels, with both axis positions.

    Segments are sorted alphabetically and channels by their maximum cell revenue, descending.
    """
    cells = materialize(
        segment_report.where(is_non_empty("channel"))
        .groupBy("segment", "channel")
        .agg(F.sum("revenue").alias("revenue"))
    )
    has_segment = is_non_empty("segment")
    channels = cells.groupBy("channel").agg(
        F.max("revenue").alias("best"), F.bool_or(has_segment).alias("shown")
    )
    channel_axis = number_rows(
        channels.where("shown"), [F.desc("best"), "channel"], "channel_pos"
    )
    segment_axis = number_rows(
        cells.where(has_segment).select("segment").distinct(),
        ["segment"],
        "segment_pos",
    )
    num_channels = channel_axis.agg(F.count("*")).scalar()
    return (
        segment_axis.withColumn(
            "slots", F.sequence(F.lit(1).cast("bigint"), num_channels)
        )
        .withColumn("channel_pos", F.explode("slots"))
        .join(channel_axis, "channel_pos")
        .join(cells, ["segment", "channel"], "left")
        .select(
            "segment",
            "channel",
            money.or_zero("revenue").alias("revenue"),
            F.col("segment_pos").cast("int"),
            F.col("channel_pos").cast("int"),
        )
    )


def pivot_grid(grid: DataFrame) -> DataFrame:
    """Pivot the grid to one row per segment and one column per channel, in axis order.

    Columns are named '<position> <channel>', since channels may differ only by case. Like
    Spark's own pivot, this raises if there are more channels than `spark.sql.pivotMaxValues`.
    """
    max_channels = int(grid.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labelled_grid = grid.withColumn(
        "heading", F.concat_ws(" ", "channel_pos", "channel")
    )
    headings = (
        labelled_grid.select("channel_pos", "heading")
        .distinct()
        .orderBy("channel_pos")
        .take(max_channels + 1)
    )
    if len(headings) > max_channels:
        raise ValueError(
            f"More than {max_channels} channels do not fit a wide table; use the long grid."
        )
    pivoted = labelled_grid.groupBy("segment").pivot(
        "heading", [row.heading for row in headings]
    )
    return pivoted.sum("revenue").orderBy("segment")


def report_totals(reports: Reports) -> DataFrame:
    """Return each panel's row count and revenue, reconciled against the monthly report."""
    displayed_reports = {
        **reports,
        "customer_rank": valid_customers(reports["customer_rank"]),
    }

    def sum_revenue(name: str) -> Column:
        return money.or_zero(F.sum(F.when(F.col("report") == name, F.col("revenue"))))

    panels = [
        F.struct(
            F.lit(name).alias("report"),
            F.count_if(F.col("report") == name).alias("row_count"),
            sum_revenue(name).alias("total_revenue"),
            (
                F.abs(sum_revenue(name) - sum_revenue("monthly_revenue")) <= TOLERANCE
            ).alias("matches_monthly"),
        )
        for name in PUBLISHED_REPORTS
    ]
    return (
        stack_reports(displayed_reports)
        .agg(F.array(*panels).alias("panels"))
        .select(F.inline("panels"))
    )


def headline(reports: Reports) -> DataFrame:
    """Return a single row with total revenue and the top product, segment and customer."""
    identified_customers = reports["customer_rank"].where(_has_id_or_name())
    segments = segment_totals(reports["revenue_by_segment_channel"])
    top_labels = {
        "top_product": _top_label(
            reports["top_products"], "revenue", "product_id", "product_name"
        ),
        "top_segment": _top_label(segments, "revenue", "segment", "segment"),
        "top_customer": _top_label(
            identified_customers, "total_revenue", "customer_id", "full_name"
        ),
    }
    total = money.or_zero(F.sum("total_revenue_usd"))
    kpis = reports["monthly_revenue"].agg(
        total.alias("total_revenue"), money.dollar_label(total).alias("revenue_label")
    )
    return kpis.withColumns(top_labels)


def _has_id_or_name() -> Column:
    return is_non_empty("customer_id") | is_non_empty("full_name")


def _top_label(df: DataFrame, measure_col: str, key_col: str, name_col: str) -> Column:
    label = F.min_by(
        non_empty_or(name_col, key_col), F.struct(-money.or_zero(measure_col), key_col)
    )
    return df.agg(F.when(F.count("*") > 0, label).otherwise(EMPTY_PLACEHOLDER)).scalar()
