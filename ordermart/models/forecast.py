"""Forecast monthly revenue per channel from year-over-year growth, seasonality and channel share.

Growth and seasonality are estimated across all channels to reduce noise from small ones.
All three components use medians, so a single outlier order does not distort the forecast.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_index, month_label
from ordermart.functions.text import or_unknown
from ordermart.operators.facts import filter_dated
from ordermart.session import materialize

MONTHS_PER_YEAR = 12


def forecast_revenue(
    facts: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast `horizon` months starting at `first_month`, training only on earlier months.

    Each row also includes the actual revenue and the channel's monthly mean as a baseline.
    """
    months_ahead = month_index("order_date_key") - month_index(F.lit(first_month))
    monthly = materialize(
        filter_dated(facts)
        .groupBy(or_unknown("channel").alias("channel"), months_ahead.alias("t"))
        .agg(F.sum("line_revenue_usd").cast("double").alias("revenue"))
    )
    history = monthly.where("t < 0")
    totals = history.groupBy("t").agg(F.sum("revenue").alias("total"))
    num_history_months = totals.agg(F.count("*")).scalar()
    # Months with no sales in any channel have a null total and are excluded from the share.
    share = F.median(F.when(F.isnotnull("total"), F.try_divide("revenue", "expected")))
    channel_months = (
        history.groupBy("channel")
        .agg(F.sum("revenue").alias("past_revenue"))
        .withColumn(
            "t", F.explode(F.sequence(F.lit(-MONTHS_PER_YEAR), F.lit(horizon - 1)))
        )
        .join(monthly, ["channel", "t"], "left")
        .join(totals, "t", "left")
        .fillna(0.0, ["revenue"])
    )
    return (
        _with_expected_total(channel_months, totals)
        .withColumn("share", share.over(Window.partitionBy("channel")))
        .where("t >= 0")
        .select(
            "channel",
            month_label(F.add_months(F.lit(first_month), "t")).alias("sales_month"),
            F.zeroifnull(F.col("share") * F.col("expected")).alias("forecast_revenue"),
            F.col("revenue").alias("actual_revenue"),
            (F.col("past_revenue") / num_history_months).alias("baseline_revenue"),
        )
    )


def _with_expected_total(months: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the `expected` total revenue across all channels for month `t`."""
    positive_totals = totals.where("total > 0")
    prior_year = positive_totals.select(
        (F.col("t") + MONTHS_PER_YEAR).alias("t"), F.col("total").alias("before")
    )
    yoy_growth = positive_totals.join(prior_year, "t").agg(
        F.median(F.col("total") / F.col("before"))
    )
    trend = F.pow(F.lit(yoy_growth.first()[0] or 1.0), F.col("t") / MONTHS_PER_YEAR)
    season = F.pmod("t", MONTHS_PER_YEAR).alias("season")
    level = F.median(F.col("total") / trend).alias("level")
    overall_level = positive_totals.agg(level).scalar()
    return (
        months.select("*", season)
        .join(positive_totals.groupBy(season).agg(level), "season", "left")
        .withColumn("expected", F.coalesce("level", overall_level) * trend)
    )
