"""Build sales facts by pricing orders and their lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import utc_day
from ordermart.functions.money import USD_RATES, Rates
from ordermart.operators.ordered import OrderedGroups, total_before
from ordermart.operators.ranking import number_rows

DELIVERED = "Delivered"
RETURNED = "Returned"
CANCELLED = "Cancelled"

BUSINESS_KEY = ("order_id", "product_id", "customer_id", "order_date_key")
# Null placeholder from dbt's surrogate key macro, so hashed keys match those of a dbt model.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

LINE_MEASURES = (
    "quantity",
    "unit_price_local",
    "discount_pct",
    "line_revenue_local",
    "currency",
    "exchange_rate_usd",
    "line_revenue_usd",
    "shipping_cost_usd",
)
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date_key",
    *LINE_MEASURES,
    "status",
    "channel",
)


def delivered(df: DataFrame) -> DataFrame:
    """Keep delivered orders or facts, which count as revenue. The status must match exactly."""
    return df.where(F.col("status") == DELIVERED)


def filter_dated(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null `order_date_key`."""
    return facts.where(F.isnotnull("order_date_key"))


def with_order_defaults(orders: DataFrame) -> DataFrame:
    """Normalise the currency code and default missing shipping costs to zero."""
    currency = money.normalize_currency_code("currency")
    shipping = money.or_zero("shipping_cost")
    return orders.withColumns({"currency": currency, "shipping_cost": shipping})


def with_line_defaults(lines: DataFrame) -> DataFrame:
    """Apply default amounts to typed lines, preserving the raw `unit_price` for quality checks."""
    return lines.withColumns(
        {
            "quantity": money.quantity_or_one("quantity"),
            "unit_price_local": money.or_zero("unit_price"),
            "discount_pct": money.or_zero("discount_pct"),
        }
    )


def price_orders(orders: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Add the order-level date key, exchange rate and shipping cost in USD.

    The full shipping cost is repeated on every line, so sum it at order grain, never line grain.
    """
    rate = money.usd_rate(F.col("currency"), rates)
    return with_order_defaults(orders).withColumns(
        {
            "order_date_key": utc_day("order_date"),
            "exchange_rate_usd": rate,
            "shipping_cost_usd": F.col("shipping_cost") * rate,
        }
    )


def price_lines(lines: DataFrame) -> DataFrame:
    """Add local and USD revenue to lines that already have defaults and an exchange rate."""
    revenue_usd = money.to_usd(F.col("line_revenue_local"), F.col("exchange_rate_usd"))
    with_local_revenue = lines.withColumn("line_revenue_local", _local_revenue())
    return with_local_revenue.withColumn("line_revenue_usd", revenue_usd)


def line_facts(
    headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Return one priced fact per line with a matching header, keeping all columns from both.

    Both join inputs are plain scans, so adaptive query execution can split skewed partitions
    caused by very large orders.
    """
    return price_lines(
        with_line_defaults(lines).join(price_orders(headers, rates), "order_id")
    )


def price_joined_lines(lines: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Build the same facts as `line_facts` from lines already joined to their raw headers."""
    return price_lines(with_line_defaults(price_orders(lines, rates)))


def order_facts(
    headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Aggregate facts to order grain for reports that do not need product detail.

    Lines are pre-aggregated, so the join processes one row per order regardless of its line count.
    """
    return _join_line_sums(headers, lines, rates, "inner")


def order_totals(
    headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Return counts, revenue and shipping (counted once) per order, even if it has no lines."""
    revenue = money.or_zero("line_revenue_usd")
    shipping = F.col("shipping_cost_usd")
    return _join_line_sums(headers, lines, rates, "left").select(
        *headers.columns,
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("product_count").alias("product_count"),
        revenue.alias("revenue_usd"),
        shipping.alias("shipping_usd"),
        (revenue + shipping).alias("order_value_usd"),
    )


def with_fact_totals(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `line_count` and `revenue_usd` to each stored order from its stored facts."""
    totals = facts.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_revenue_usd").alias("revenue_usd")
    )
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "line_count": F.zeroifnull("line_count"),
            "revenue_usd": money.or_zero("revenue_usd"),
        }
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Number each order's lines from 0 in staging order, dropping lines with a null `order_id`."""
    ordered = OrderedGroups.of(
        lines.where(F.isnotnull("order_id")), ["order_id"], ["line_id"]
    )
    numbered = ordered.scan(line_pos=total_before(F.lit(1))).rows
    return numbered.withColumn("line_pos", F.col("line_pos").cast("int"))


def with_hash_key(
    facts: DataFrame, key_cols: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Add the business key's MD5 as a surrogate key. An order's lines for one product share it."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART))
        for name in key_cols
    ]
    return facts.withColumn("fact_sales_id", F.md5(F.concat_ws("-", *parts)))


def with_sequence_key(
    facts: DataFrame, key_cols: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Add a sequential surrogate key, starting at 1 and ordered by business key."""
    return number_rows(facts, [*key_cols, "line_id"], "fact_sales_id")


def with_line_value(facts: DataFrame) -> DataFrame:
    """Add each line's total value: its revenue plus the order's full shipping cost."""
    value = F.col("line_revenue_usd") + F.col("shipping_cost_usd")
    return facts.withColumn("total_order_line_value_usd", value)


def _local_revenue() -> Column:
    return money.net_amount(
        F.col("quantity"), F.col("unit_price_local"), F.col("discount_pct")
    )


def _join_line_sums(
    headers: DataFrame, lines: DataFrame, rates: Rates, how: str
) -> DataFrame:
    line_totals = (
        with_line_defaults(lines)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.sum(_local_revenue()).alias("line_revenue_local"),
        )
    )
    revenue_usd = money.to_usd(F.col("line_revenue_local"), F.col("exchange_rate_usd"))
    orders = price_orders(headers, rates).join(line_totals, "order_id", how)
    return orders.withColumn("line_revenue_usd", revenue_usd)
