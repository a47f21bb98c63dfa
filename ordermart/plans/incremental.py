"""Queries that merge the order feed into warehouse tables.

The source tables are read-only and seed any tables missing from the warehouse at `out_dir`.
Existing tables are updated incrementally, so the feed can be loaded in batches or replayed.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import star
from ordermart.jobs import daily_load, fact_history, merges, sync
from ordermart.jobs.bootstrap import has_orders, import_facts, import_orders
from ordermart.jobs.merges import MUTABLE_FACT_COLUMNS
from ordermart.jobs.store import LINE_KEY
from ordermart.operators import customer_merge, customers, facts, feed, products
from ordermart.operators.order_history import capture_changes, status_periods
from ordermart.operators.skew import salted_join, bloom_prefilter
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import run_concurrently
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import Table, Warehouse

# Initial watermark: when the stored orders were last synced from the source system.
LAST_SYNC = datetime(2025, 1, 1, tzinfo=UTC)
# The last batch date included in the first of two runs.
FIRST_RUN_THROUGH = date(2025, 2, 14)
SYNC_NIGHTS = (FIRST_RUN_THROUGH, date.max)


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed record for each order and return the orders table."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_table(
        warehouse, star.ORDERS, lambda: facts.with_order_defaults(source.headers)
    )
    actions = merges.upsert_orders(warehouse, source.feed)
    orders = star.ORDERS.declared_part(warehouse.read(star.ORDERS))
    shipping_cost = F.col("shipping_cost").cast(
        source.headers.schema["shipping_cost"].dataType
    )
    return _with_actions(orders.withColumn("shipping_cost", shipping_cost), actions)


def fact_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete and reinsert the lines of every resent order and return the fact table."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_facts(warehouse, source)
    resent = merges.reload_facts(warehouse, source.feed).withColumn(
        "reloaded", F.lit(True)
    )
    return cast_decimals_to_double(
        warehouse.read(star.FACT_SALES)
        .join(resent, "order_id", "left")
        .fillna(False, "reloaded"),
        *("order_id", "line_pos", "customer_id", "product_id", "order_date_key"),
        *("status", "line_revenue_usd", "reloaded"),
    )


def fact_schema_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate legacy facts to the current schema and load the feed with new surrogate keys."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = star.FACT_SALES
    _seed_table(
        warehouse, table, lambda: table.with_missing_columns(source.legacy_facts)
    )
    merges.reload_facts(warehouse, source.feed)
    return cast_decimals_to_double(
        warehouse.read(table), "fact_sales_id", *facts.FACT_COLUMNS
    )


def fact_partial_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert feed lines into the fact table, updating only mutable columns and deleting no rows."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_facts(warehouse, source, "updated_at")
    actions = merges.upsert_facts(warehouse, source.feed)
    sales = _with_actions(warehouse.read(star.FACT_SALES), actions)
    return cast_decimals_to_double(
        sales, *LINE_KEY, "product_id", "channel", *MUTABLE_FACT_COLUMNS, "action"
    )


def warehouse_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into facts, customers and products in two runs and return them joined."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        lambda: _seed_facts(warehouse, source, "updated_at"),
        lambda: _seed_table(
            warehouse, star.DIM_CUSTOMER, lambda: customers.dim_customer(source.headers)
        ),
        lambda: _seed_table(
            warehouse, star.DIM_PRODUCT, lambda: products.dim_product(source.lines)
        ),
    )
    in_first_run = F.col("batch_date") <= FIRST_RUN_THROUGH
    for batch_filter in (in_first_run, ~in_first_run):
        merges.merge_batch(warehouse, source.feed.where(batch_filter))
    sales = warehouse.read(star.FACT_SALES)
    versions = warehouse.read(star.DIM_CUSTOMER)
    line_key = F.struct(*LINE_KEY)
    enriched_sales = customers.with_version(
        sales, versions, ["customer_key", "segment"], line_key
    )
    dim_product = warehouse.read(star.DIM_PRODUCT)
    return cast_decimals_to_double(
        salted_join(
            enriched_sales, dim_product, ["product_id"], line_key, judge_by=sales
        ),
        *(
            *LINE_KEY,
            "customer_id",
            "order_date_key",
            "product_id",
            *MUTABLE_FACT_COLUMNS,
        ),
        *("product_name", "category", "customer_key", "segment"),
    )


def incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the earlier daily batches, then the latest one, and return the delivery ledger."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not has_orders(warehouse):
        import_orders(warehouse, source.headers, source.lines)
    is_latest = F.col("batch_date") == F.lit(
        source.feed.agg(F.max("batch_date")).first()[0]
    )
    for batch_filter in (~is_latest, is_latest):
        daily_load.load_daily_batches(warehouse, source.feed.where(batch_filter))
    return cast_decimals_to_double(warehouse.read(star.DELIVERY_LEDGER))


def changed_orders(
    spark: SparkSession, data_dir: str, last_sync: datetime = LAST_SYNC
) -> DataFrame:
    """Return the orders changed since the last sync, each classified as new or updated."""
    source = SourceTables(spark, data_dir)
    return feed.classify_changes(
        feed.changes_since(source.feed, last_sync), source.headers
    )


def new_orders_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append feed orders that are not yet in the warehouse and return the inserted orders."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not has_orders(warehouse):
        import_orders(warehouse, source.headers, source.lines)
    new_orders = feed.with_totals(sync.append_new_orders(warehouse, source.feed))
    return cast_decimals_to_double(
        new_orders,
        "order_id",
        "feed_id",
        "batch_date",
        "status",
        "line_count",
        "revenue_usd",
    )


def nightly_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nights: Sequence[date] = SYNC_NIGHTS,
) -> DataFrame:
    """Sync the stored orders once per night, and return each with the sync that last wrote it."""
    warehouse = Warehouse(spark, out_dir)
    _sync_nights(warehouse, SourceTables(spark, data_dir), nights)
    orders = warehouse.read(star.ORDERS).select("order_id", "status", "sync_no")
    totals = facts.with_fact_totals(orders, warehouse.read(star.FACT_SALES))
    return cast_decimals_to_double(
        totals, "order_id", "status", "line_count", "revenue_usd", "sync_no"
    )


def sync_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill orders missed by the nightly syncs and return their before and after values."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _sync_nights(
        warehouse, source, SYNC_NIGHTS[sync.read_checkpoint(warehouse).sync_no :]
    )
    return cast_decimals_to_double(
        sync.backfill(warehouse, source.feed, _report_dir(warehouse))
    )


def customer_scd2_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's segment changes into the legacy customer dimension (SCD Type 2)."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_table(warehouse, star.DIM_CUSTOMER, lambda: source.legacy_customers)
    merges.version_customers(warehouse, source.feed)
    versions = warehouse.read(star.DIM_CUSTOMER)
    return versions.select(
        "customer_key", *customer_merge.VERSION_IDENTITY, *customers.VALIDITY_COLUMNS
    )


def product_scd1_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's latest names and categories into the product dimension (SCD Type 1)."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_table(warehouse, star.DIM_PRODUCT, lambda: products.dim_product(source.lines))
    actions = merges.correct_products(warehouse, source.feed)
    return _with_actions(warehouse.read(star.DIM_PRODUCT), actions)


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the restated report and return monthly revenue before and after the feed load."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _seed_facts(warehouse, source)
    monthly_revenue = merges.restate_monthly_report(
        warehouse, source.feed, _report_dir(warehouse)
    )
    return cast_decimals_to_double(monthly_revenue)


def late_history_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair stored customer history from the feed; return added, removed and re-dated versions."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        lambda: _seed_table(
            warehouse, star.ORDERS, lambda: facts.with_order_defaults(source.headers)
        ),
        lambda: _seed_table(
            warehouse, star.DIM_CUSTOMER, lambda: customers.dim_customer(source.headers)
        ),
    )
    return merges.repair_customers(warehouse, source.feed)


def fact_audit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the facts of every order version and return them with their validity dates."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.exists(star.ORDER_VERSIONS):
        fact_history.start_history(warehouse, source.headers, source.lines)
    fact_history.append_versions(warehouse, source.feed)
    return cast_decimals_to_double(fact_history.read_history(warehouse))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each order spent in each status."""
    source = SourceTables(spark, data_dir)
    return status_periods(source.headers, source.feed)


def order_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed header fields and added and removed line counts per feed record."""
    source = SourceTables(spark, data_dir)
    fields = star.ORDERS.schema.names[1:]
    return capture_changes(source.headers, source.lines, source.feed, fields)


def _seed_table(
    warehouse: Warehouse, table: Table, rows: Callable[[], DataFrame]
) -> None:
    if not warehouse.exists(table):
        warehouse.overwrite(table, rows())


def _seed_facts(warehouse: Warehouse, source: SourceTables, *further: str) -> None:
    if not warehouse.exists(star.FACT_SALES):
        import_facts(warehouse, source.headers, source.lines, further=further)


def _with_actions(target: DataFrame, actions: DataFrame) -> DataFrame:
    join_keys = actions.columns[:-1]
    affected_keys = actions.select(join_keys[0])
    candidates = bloom_prefilter(target, affected_keys).join(actions, join_keys, "left")
    unaffected = bloom_prefilter(target, affected_keys, "left_anti")
    return candidates.unionByName(unaffected, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )


def _sync_nights(
    warehouse: Warehouse, source: SourceTables, nights: Sequence[date]
) -> None:
    if not warehouse.exists(star.SYNC_LOG):
        sync.start_from(warehouse, source.headers, source.lines, LAST_SYNC)
    for sync_date in nights:
        available_feed = source.feed.where(F.col("batch_date") <= sync_date)
        sync.sync(warehouse, available_feed, _report_dir(warehouse))


def _report_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/reports"
