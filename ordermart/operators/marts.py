"""Data marts that supplement the published reports, by category, time, sales rep and geography.

Window functions run over monthly or per-rep aggregates, so partition size is bounded by the number
of months or sales reps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import (
    calendar_parts,
    month_index,
    month_label,
    month_start,
)
from ordermart.functions.text import or_unknown
from ordermart.operators.calendar import subtotals
from ordermart.operators.facts import (
    CANCELLED,
    DELIVERED,
    RETURNED,
    filter_dated,
    line_facts,
)
from ordermart.operators.ranking import accumulate
from ordermart.operators.reports import revenue
from ordermart.operators.skew import salted_join
from ordermart.session import materialize

GEOGRAPHY_LEVELS = ("region", "country", "city")


def flat_extract(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    current_customers: DataFrame,
) -> DataFrame:
    """Denormalise facts with their calendar, product and current customer attributes."""
    orders = salted_join(
        headers, current_customers, ["customer_id"], spread_by="order_id"
    )
    items = salted_join(
        lines.drop("product_name", "category"), products, ["product_id"], "line_id"
    )
    return (
        line_facts(orders, items)
        .withColumns(calendar_parts("order_date_key"))
        .withColumnRenamed("order_date_key", "full_date")
        .select(
            *("line_id", "order_id", "full_date", "year", "quarter", "month"),
            *(
                "product_id",
                "product_name",
                "category",
                "customer_id",
                "full_name",
                "segment",
            ),
            *("status", "channel", "line_revenue_usd"),
        )
    )


def top_products_by_category(
    facts: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue per category and year, with their category share."""
    product_revenue = (
        filter_dated(facts)
        .groupBy(F.year("order_date_key").alias("year"), "product_id")
        .agg(revenue())
    )
    yearly = materialize(product_revenue.join(products, "product_id"))
    group_cols = ["year", "category"]
    totals = yearly.groupBy(*group_cols).agg(F.sum("revenue").alias("total"))
    # Spark also applies the row number limit before the shuffle, which keeps partitions small.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        yearly.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "position",
            "product_id",
            "product_name",
            "revenue",
            money.percent_of(F.col("revenue"), F.col("total")).alias("pct_of_category"),
        )
    )


def product_growth(facts: DataFrame) -> DataFrame:
    """Return monthly revenue per product, with 1- and 12-month lags and a year-to-date total."""
    monthly = (
        filter_dated(facts)
        .where("product_id IS NOT NULL")
        .groupBy("product_id", month_start("order_date_key").alias("month"))
        .agg(revenue())
        .withColumn("index", month_index("month"))
    )
    product_window = Window.partitionBy("product_id").orderBy("index")
    ytd_window = Window.partitionBy("product_id", F.year("month")).orderBy("index")
    total = F.sum("revenue")
    return monthly.withColumns(
        {
            "previous_month_revenue": total.over(product_window.rangeBetween(-1, -1)),
            "previous_year_revenue": total.over(product_window.rangeBetween(-12, -12)),
        }
    ).select(
        "product_id",
        month_label("month").alias("sales_month"),
        "revenue",
        "previous_month_revenue",
        "previous_year_revenue",
        total.over(ytd_window).alias("ytd_revenue"),
    )


def product_pareto(facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue in descending order, with cumulative revenue share."""
    product_revenue = (
        facts.where("product_id IS NOT NULL").groupBy("product_id").agg(revenue())
    )
    ranked = accumulate(
        product_revenue.where("revenue > 0"),
        [F.desc("revenue"), "product_id"],
        "revenue",
    )
    share = money.percent_of(F.col("running_total"), F.col("grand_total"))
    return ranked.select(
        "product_id", "revenue", "position", share.alias("cumulative_pct")
    )


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Return monthly active customers, revenue and retention by first-purchase cohort."""
    activity = (
        filter_dated(facts)
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start("order_date_key").alias("month"))
        .agg(revenue())
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_metrics = activity.groupBy(
        "cohort", (month_index("month") - month_index("cohort")).alias("months_since")
    ).agg(F.count("*").alias("customer_count"), F.sum("revenue").alias("revenue"))
    cohort_size = F.min_by("customer_count", "months_since").over(
        Window.partitionBy("cohort")
    )
    return cohort_metrics.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "customer_count",
        "revenue",
        (F.col("customer_count") / cohort_size).alias("retention"),
    )


def revenue_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile gross to delivered revenue per category and channel, across all order statuses."""
    gross_amount = F.col("quantity") * F.col("unit_price_local")
    totals = facts.groupBy("product_id", "channel", "status").agg(
        F.sum(money.to_usd(gross_amount, F.col("exchange_rate_usd"))).alias("gross"),
        revenue("net"),
    )
    status = F.coalesce("status", F.lit(""))

    def sum_net_if(condition: Column) -> Column:
        return money.or_zero(F.sum(F.when(condition, F.col("net"))))

    return (
        totals.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*(or_unknown(name).alias(name) for name in ("category", "channel")))
        .agg(
            F.sum("gross").alias("gross_usd"),
            (F.sum("gross") - F.sum("net")).alias("discount_usd"),
            sum_net_if(status == DELIVERED).alias("delivered_usd"),
            sum_net_if(status == RETURNED).alias("returned_usd"),
            sum_net_if(status == CANCELLED).alias("cancelled_usd"),
            sum_net_if(~status.isin(DELIVERED, RETURNED, CANCELLED)).alias("other_usd"),
        )
    )


def sales_rep_ranking(order_facts: DataFrame) -> DataFrame:
    """Rank sales reps by quarterly revenue, using each rep's latest non-null name that quarter."""
    name_sort_key = F.when(
        F.isnotnull("sales_rep_name"), F.struct("order_date", "order_id")
    )
    rank_window = Window.partitionBy("year", "quarter").orderBy(F.desc("revenue"))
    return (
        filter_dated(order_facts)
        .where("sales_rep_id IS NOT NULL")
        .withColumns(calendar_parts("order_date_key"))
        .groupBy("year", "quarter", "sales_rep_id")
        .agg(
            F.max_by("sales_rep_name", name_sort_key).alias("sales_rep_name"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            revenue(),
        )
        .withColumn("revenue_rank", F.dense_rank().over(rank_window).cast("bigint"))
    )


def geography_rollup(order_totals: DataFrame) -> DataFrame:
    """Roll up orders, customers, revenue and shipping by city, country, region and grand total."""
    geography_cols = [
        or_unknown(f"customer_{name}").alias(name) for name in GEOGRAPHY_LEVELS
    ]
    # Pre-aggregate by customer and location, since the rollup replicates each row once per level.
    per_customer = order_totals.groupBy(*geography_cols, "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("shipping_usd").alias("shipping_usd"),
    )
    return subtotals(
        per_customer,
        GEOGRAPHY_LEVELS,
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("revenue_usd").alias("revenue"),
        F.sum("shipping_usd").alias("shipping_usd"),
    )
