"""Staging and warehouse writes for incoming orders, shared by all load jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import star
from ordermart.functions.money import Rates
from ordermart.jobs.model_updates import note_changes
from ordermart.operators import feed
from ordermart.operators.facts import (
    FACT_COLUMNS,
    with_fact_totals,
    with_order_defaults,
)
from ordermart.operators.ranking import number_rows
from ordermart.session import run_concurrently
from ordermart.sources.warehouse import Table, Warehouse

LINE_KEY = ("order_id", "line_pos")
# Columns that identify the most recently loaded export for a stored order.
LINEAGE_COLUMNS = ("export_id", "received_at", "file_name")


def stage_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    lines: DataFrame,
    arrival_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the staging tables with already deduplicated orders and their priced lines.

    Assign `line_id` and `fact_sales_id` in `arrival_columns` order, each continuing from its
    stored maximum. Return both staging tables, read back from storage.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(star.ORDERS_STAGING, orders),
        lambda: warehouse.overwrite(
            star.ORDER_LINES_STAGING,
            _assign_surrogate_keys(warehouse, lines, arrival_columns),
        ),
    )
    return warehouse.read(star.ORDERS_STAGING), warehouse.read(star.ORDER_LINES_STAGING)


def stage_feed_records(
    warehouse: Warehouse, feed_records: DataFrame, rates: Rates
) -> tuple[DataFrame, DataFrame]:
    """Stage headers and priced lines from feed records. Expects one record per order."""
    lines = feed.priced_lines(feed_records, rates)
    return stage_orders(
        warehouse, to_order_headers(warehouse, feed_records), lines, feed.ARRIVAL_ORDER
    )


def to_order_headers(warehouse: Warehouse, feed_records: DataFrame) -> DataFrame:
    """Convert feed records, one per order, to rows of the `orders` table.

    Each row inherits the lineage columns of the order it replaces, so reloading that export does
    not revert the update.
    """
    headers = with_order_defaults(feed_records).drop("line_items", "batch_date")
    stored_df = warehouse.read(star.ORDERS)
    if lineage_columns := [
        name for name in LINEAGE_COLUMNS if name in stored_df.columns
    ]:
        lineage_df = stored_df.join(feed_records, "order_id", "left_semi").select(
            "order_id", *lineage_columns
        )
        headers = headers.join(lineage_df, "order_id", "left")
    return headers


def replace_orders(warehouse: Warehouse, orders: DataFrame, lines: DataFrame) -> None:
    """Upsert staged orders and replace all their lines and facts, even if they now have none.

    Missing columns are added to tables with an older schema. Rows are replaced by order id, so a
    rerun changes only surrogate keys. Headers are written last, so jobs that use them to track
    progress reprocess the orders after an interruption.
    """
    note_changes(warehouse, orders, lines)
    order_ids = orders.select("order_id")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            star.ORDER_LINES, star.ORDER_LINES.declared_part(lines), order_ids
        ),
        lambda: warehouse.replace(
            star.FACT_SALES, star.FACT_SALES.declared_part(lines), order_ids
        ),
    )
    warehouse.replace(star.ORDERS, orders, order_ids)


def append_orders(warehouse: Warehouse, orders: DataFrame, lines: DataFrame) -> None:
    """Append new staged orders, leaving existing rows unchanged.

    Headers are written last, so an interrupted run's orders are reprocessed by the next run.
    """

    def append_lines(table: Table) -> None:
        warehouse.append_new(table, table.declared_part(lines), LINE_KEY)

    note_changes(warehouse, orders, lines)
    run_concurrently(
        warehouse.spark,
        lambda: append_lines(star.ORDER_LINES),
        lambda: append_lines(star.FACT_SALES),
    )
    warehouse.append_new(star.ORDERS, orders, ["order_id"])


def get_stored_order_states(warehouse: Warehouse, feed_records: DataFrame) -> DataFrame:
    """Return the stored `status`, `updated_at`, `line_count` and `revenue_usd` of these orders."""
    order_ids = feed_records.select("order_id").distinct()
    orders = warehouse.read_matching(star.ORDERS, order_ids)
    facts = warehouse.read_matching(star.FACT_SALES, order_ids)
    if "updated_at" not in orders.columns:
        orders = orders.withColumn("updated_at", F.lit(None).cast("timestamp"))
    return with_fact_totals(orders.select("order_id", "status", "updated_at"), facts)


def _assign_surrogate_keys(
    warehouse: Warehouse, lines: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    columns = (*arrival_columns, "line_pos", "product_name", "category", *FACT_COLUMNS)
    numbered_df, max_line_id, max_fact_id = run_concurrently(
        warehouse.spark,
        lambda: number_rows(
            lines.select(*columns), [*arrival_columns, "line_pos"], "number"
        ),
        lambda: warehouse.greatest_key(star.ORDER_LINES, "line_id"),
        lambda: warehouse.greatest_key(star.FACT_SALES, "fact_sales_id"),
    )
    surrogate_keys = {
        "line_id": F.col("number") + max_line_id,
        "fact_sales_id": F.col("number") + max_fact_id,
    }
    return numbered_df.withColumns(surrogate_keys).drop("number", *arrival_columns)
