"""Data quality rules for orders and lines. Rules report issues; only deduplication drops rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import month_label, month_start, utc_day
from ordermart.functions.money import USD_RATES, Rates
from ordermart.functions.text import clean_category, is_non_empty, title_case
from ordermart.operators.products import category_conflicts
from ordermart.operators.skew import salted_join, estimate_task_count
from ordermart.session import materialize

DUPLICATE_KEY = ("order_id", "product_id", "unit_price")

# Log message template for each rule, formatted with the product ID and order ID.
MESSAGES = {
    "casing_drift": "Category casing drift product %s in order %s",
    "missing_price": "Missing price for product %s in order %s",
    "duplicate_line": "Duplicate line for product %s in order %s",
}
NULL_IN_MESSAGE = "None"


def has_casing_drift(category: Column) -> Column:
    """Return true where the raw, untrimmed category is not in title case; false for null."""
    return F.coalesce(category != title_case(category), F.lit(False))


def lacks_price(product_id: Column, has_price: Column) -> Column:
    """Return true where a line has a product ID but no price. Zero does not count as missing."""
    return is_non_empty(product_id) & ~has_price


def currency_rule(rates: Rates = USD_RATES) -> Column:
    """Return the name of the rule that the raw `currency` violates, or null if valid."""
    has_rate = F.upper("currency").isin(money.BASE_CURRENCY, *rates)
    return F.when(~is_non_empty("currency"), "currency_missing").when(
        ~has_rate, "currency_unrated"
    )


def discount_rule() -> Column:
    """Return the name of the rule that the raw `discount_pct` violates, or null if valid."""
    discount = F.col("discount_pct")
    return F.when(discount.isNull(), "discount_missing").when(
        ~discount.between(0, 100), "discount_out_of_range"
    )


def line_issues(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Build the load's issue log: one row per casing drift or missing price (per `price_given`)."""
    violations = {
        "casing_drift": has_casing_drift(F.col("category")),
        "missing_price": lacks_price(F.col("product_id"), F.col("price_given")),
    }
    issues = [
        F.when(
            condition, F.struct(F.lit(rule).alias("rule"), _format_issue_message(rule))
        )
        for rule, condition in violations.items()
    ]
    flagged = lines.withColumn("issue", F.explode(F.array(*issues))).where(
        "issue IS NOT NULL"
    )
    return flagged.select(
        "issue.rule", *id_cols, "order_id", "product_id", "issue.detail"
    )


def category_variants(lines: DataFrame) -> DataFrame:
    """Return each raw category with its cleaned label, casing drift flag and line count."""
    raw_category = F.col("raw_category")
    variant_counts = lines.groupBy(F.col("category").alias("raw_category")).count()
    return variant_counts.select(
        raw_category,
        clean_category(raw_category).alias("category"),
        has_casing_drift(raw_category).alias("casing_drift"),
        F.col("count").alias("line_count"),
    )


def currency_and_discount_issues(
    headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Return orders missing a currency or exchange rate, and lines with an invalid discount."""
    currencies = headers.select(
        currency_rule(rates).alias("rule"), "order_id", "currency"
    )
    discounts = lines.select(
        discount_rule().alias("rule"), "order_id", "line_id", "discount_pct"
    )
    return (
        currencies.unionByName(discounts, allowMissingColumns=True)
        .where("rule IS NOT NULL")
        .select("rule", "order_id", "line_id", "currency", "discount_pct")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per order, product and price, and count the duplicates removed.

    Lines with a null order ID are never treated as duplicates.
    """
    orphan_key = F.when(F.isnull("order_id"), F.col("line_id"))
    non_key_cols = [name for name in lines.columns if name not in DUPLICATE_KEY]
    return (
        lines.groupBy(*DUPLICATE_KEY, orphan_key)
        .agg(
            *(F.min_by(name, "line_id").alias(name) for name in non_key_cols),
            (F.count("*") - 1).alias("removed_count"),
        )
        .select(*lines.columns, "removed_count")
    )


def duplicate_issues(lines: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return one issue log row for each line that `deduplicate_lines` removed."""
    key = F.struct(*DUPLICATE_KEY)
    retained = (
        deduplicated.where("removed_count > 0")
        .select(key, "line_id")
        .toDF("_key", "_first")
    )
    duplicates = (
        lines.withColumn("_key", key).join(retained, "_key").where("line_id != _first")
    )
    return duplicates.select(
        F.lit("duplicate_line").alias("rule"),
        "line_id",
        "order_id",
        "product_id",
        _format_issue_message("duplicate_line"),
    )


def duplicate_impact(facts: DataFrame) -> DataFrame:
    """Compare monthly revenue before and after deduplication."""
    groups = facts.groupBy(
        month_start("order_date_key").alias("month"), *DUPLICATE_KEY
    ).agg(
        F.sum("line_revenue_usd").alias("loaded"),
        F.min_by("line_revenue_usd", "line_id").alias("kept"),
        (F.count("*") - 1).alias("repeats"),
    )
    return groups.groupBy(month_label("month").alias("sales_month")).agg(
        F.sum("repeats").alias("duplicate_lines"),
        F.sum("loaded").alias("revenue_as_loaded"),
        F.sum("kept").alias("revenue_deduplicated"),
    )


def currency_exposure(order_facts: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Aggregate orders and revenue by currency, flagging whether its exchange rate is known."""
    return order_facts.groupBy(
        "currency", currency_rule(rates).isNull().alias("is_rated")
    ).agg(
        F.max("exchange_rate_usd").alias("exchange_rate_usd"),
        F.count("*").alias("order_count"),
        F.sum("line_revenue_local").alias("revenue_local"),
        F.sum("line_revenue_usd").alias("revenue_usd"),
    )


def monthly_scorecard(
    headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Count fact rows per month, in total and for each of the six known issue types.

    Headers and lines are joined once. The expensive category rules run on the aggregated result.
    """
    variant_counts = materialize(_count_category_variants(headers, lines, rates))
    line_count = F.col("line_count")
    metrics = {
        "line_count": line_count,
        "casing_drift": F.when(has_casing_drift(F.col("category")), line_count),
        "category_conflict": F.when(F.isnotnull("variant_count"), line_count),
        "missing_price": F.col("missing_price"),
        "duplicate_line": line_count - F.col("first_lines"),
        "bad_currency": F.col("bad_currency"),
        "bad_discount": F.col("bad_discount"),
    }
    return (
        variant_counts.where("is_fact")
        .join(category_conflicts(variant_counts), "product_id", "left")
        .groupBy("month")
        .agg(
            *(F.zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items())
        )
        .select(month_label("month").alias("sales_month"), *metrics)
    )


def _count_category_variants(
    headers: DataFrame, lines: DataFrame, rates: Rates
) -> DataFrame:
    """Count lines and issues per month, product and raw category.

    Lines without a header are not facts, but are included as they can cause category conflicts.
    Each task holds several copies of its lines, so the task count scales with the input size.
    """
    # Give each line with a null order ID a unique join key that cannot match a header.
    join_key = F.concat(F.lit("#"), "order_id")
    keyed = lines.withColumn(
        "order_id", F.coalesce(join_key, F.col("line_id").cast("string"))
    )
    orders = headers.select(
        join_key.alias("order_id"),
        F.lit(True).alias("is_fact"),
        month_start(utc_day("order_date")).alias("month"),
        currency_rule(rates).isNotNull().alias("has_bad_currency"),
    )
    line_groups = (
        salted_join(
            keyed, orders, ["order_id"], "line_id", tasks=estimate_task_count(lines)
        )
        .groupBy(*DUPLICATE_KEY, "category", "is_fact", "month", "has_bad_currency")
        .agg(
            F.min("line_id").alias("line_id"),
            F.count("*").alias("line_count"),
            F.count(discount_rule()).alias("bad_discount"),
        )
    )
    # Each window partition has one row per raw category, regardless of the number of duplicates.
    is_first = (
        F.row_number().over(Window.partitionBy(*DUPLICATE_KEY).orderBy("line_id")) == 1
    )
    is_price_missing = lacks_price(F.col("product_id"), F.isnotnull("unit_price"))
    return (
        line_groups.withColumn("is_first", is_first)
        .groupBy("is_fact", "month", "product_id", "category")
        .agg(
            F.min("line_id").alias("line_id"),
            F.sum("line_count").alias("line_count"),
            F.count_if("is_first").alias("first_lines"),
            F.sum(F.when(is_price_missing, F.col("line_count"))).alias("missing_price"),
            F.sum(F.when(F.col("has_bad_currency"), F.col("line_count"))).alias(
                "bad_currency"
            ),
            F.sum("bad_discount").alias("bad_discount"),
        )
    )


def _format_issue_message(rule: str) -> Column:
    ids = [
        F.coalesce(name, F.lit(NULL_IN_MESSAGE)) for name in ("product_id", "order_id")
    ]
    return F.format_string(MESSAGES[rule], *ids).alias("detail")
