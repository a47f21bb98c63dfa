"""Process the order feed: typed, nested order versions that may each arrive more than once."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.money import USD_RATES, Rates
from ordermart.operators import facts
from ordermart.operators.merge import keep_first_by_key, keep_last_by_key
from ordermart.schemas import NESTED_HEADER_FIELDS

ARRIVAL_ORDER = ("feed_id",)
UPDATE_ORDER = ("updated_at", "feed_id")


def flatten(feed: DataFrame) -> DataFrame:
    """Flatten the customer and sales rep structs into header columns. Line items stay nested."""
    header_cols = {column: F.col(path) for column, path in NESTED_HEADER_FIELDS.items()}
    return feed.withColumns(header_cols).drop("customer", "sales_rep")


def drop_redeliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by `feed_id`, keeping every version of each order."""
    return feed.dropDuplicates(["feed_id"])


def latest_orders(feed: DataFrame) -> DataFrame:
    """Return the most recently received version of each order."""
    return keep_last_by_key(feed, "order_id", ARRIVAL_ORDER)


def unseen_orders(feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return the first received version of each order that is not in `stored_orders`."""
    return keep_first_by_key(feed, "order_id", ARRIVAL_ORDER).join(
        stored_orders, "order_id", "left_anti"
    )


def changes_since(feed: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return records updated strictly after `watermark`, or all timestamped ones if it is None."""
    timestamped = feed.dropna(subset=["order_id", "updated_at"])
    return (
        timestamped
        if watermark is None
        else timestamped.where(F.col("updated_at") > watermark)
    )


def classify_changes(changes: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return each order's latest change, labelled 'new' or 'updated', with the next watermark."""
    deduplicated = drop_redeliveries(
        changes.select("order_id", "feed_id", "updated_at", "status")
    )
    latest = keep_last_by_key(
        deduplicated, "order_id", UPDATE_ORDER, F.count("*").alias("change_count")
    )
    existing = stored_orders.select("order_id", F.lit("updated").alias("change_type"))
    return latest.join(existing, "order_id", "left").select(
        "order_id",
        F.coalesce("change_type", F.lit("new")).alias("change_type"),
        "change_count",
        "feed_id",
        "updated_at",
        "status",
        changes.agg(F.max("updated_at")).scalar().alias("next_sync"),
    )


def explode_lines(feed: DataFrame) -> DataFrame:
    """Return one row per raw line item, with `line_pos` and its order's columns."""
    items = feed.select("*", F.posexplode("line_items").alias("line_pos", "item"))
    return items.select("*", "item.*").drop("line_items", "item")


def priced_lines(feed: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Return one priced fact per line item."""
    return facts.price_lines(
        facts.with_line_defaults(explode_lines(facts.price_orders(feed, rates)))
    )


def with_totals(feed: DataFrame, rates: Rates = USD_RATES) -> DataFrame:
    """Add `line_count` and `revenue_usd` to each feed record without a shuffle."""

    def add_line_revenue(acc: Column, line: Column) -> Column:
        amount = money.net_amount(
            money.quantity_or_one(line["quantity"]),
            money.or_zero(line["unit_price"]),
            money.or_zero(line["discount_pct"]),
        )
        return (acc + amount).cast(money.LOCAL_AMOUNT_TYPE)

    local_revenue = F.aggregate(
        "line_items", F.lit(0).cast(money.LOCAL_AMOUNT_TYPE), add_line_revenue
    )
    return facts.price_orders(feed, rates).withColumns(
        {
            "line_count": F.zeroifnull(F.array_size("line_items")).cast("bigint"),
            "revenue_usd": money.to_usd(
                money.or_zero(local_revenue), F.col("exchange_rate_usd")
            ),
        }
    )
