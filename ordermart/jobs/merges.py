"""Jobs that merge a batch of order feed records into individual warehouse tables.

Each job reads the current state of its table and writes only the rows affected by the batch.
Reprocessing the same batch changes no values, so an interrupted job can safely be rerun.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import star
from ordermart.functions.money import USD_RATES, Rates
from ordermart.jobs.dimensions import tracked_attributes
from ordermart.jobs.publish import report_path
from ordermart.jobs.store import LINE_KEY, to_order_headers
from ordermart.operators import customer_merge, facts, feed, merge, products, reports
from ordermart.operators.ranking import number_rows
from ordermart.session import materialize, run_concurrently
from ordermart.sources.csv_files import write_csv
from ordermart.sources.warehouse import Warehouse

# Fact columns that can change after the order is placed.
MUTABLE_FACT_COLUMNS = ("status", "line_revenue_usd", "shipping_cost_usd", "updated_at")
STAR_MERGES = ("facts", "customers", "products")


def merge_batch(
    warehouse: Warehouse,
    copies: DataFrame,
    targets: Iterable[str] = STAR_MERGES,
    rates: Rates = USD_RATES,
) -> None:
    """Merge a batch into the selected targets concurrently: facts, customers and/or products."""
    jobs = {
        "facts": partial(upsert_facts, rates=rates),
        "customers": version_customers,
        "products": correct_products,
    }
    run_concurrently(
        warehouse.spark,
        *(partial(jobs[name], warehouse, copies) for name in set(targets))
    )


def upsert_orders(warehouse: Warehouse, copies: DataFrame) -> DataFrame:
    """Upsert headers from each order's latest record. Return the ids and the `action` taken."""
    incoming_df = materialize(
        to_order_headers(warehouse, feed.latest_orders(copies.drop("line_items")))
    )
    order_ids = incoming_df.select("order_id")
    matched_df = warehouse.read(star.ORDERS).join(order_ids, "order_id", "left_semi")
    replaced_df = matched_df.select("order_id", F.lit("replaced").alias("action"))
    actions = materialize(
        order_ids.join(replaced_df, "order_id", "left").fillna({"action": "inserted"})
    )
    warehouse.replace(star.ORDERS, incoming_df, order_ids)
    return actions


def reload_facts(
    warehouse: Warehouse, copies: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Replace all facts for each order using its latest feed record. Return the order ids.

    New surrogate keys continue from the stored maximum. A table with an older schema is migrated.
    """
    latest_orders = materialize(feed.latest_orders(copies))
    lines = feed.priced_lines(latest_orders, rates).select(
        "line_pos", *facts.FACT_COLUMNS
    )
    order_ids = latest_orders.select("order_id")
    warehouse.replace(
        star.FACT_SALES, _assign_surrogate_keys(warehouse, lines), order_ids
    )
    return order_ids


def upsert_facts(
    warehouse: Warehouse, copies: DataFrame, rates: Rates = USD_RATES
) -> DataFrame:
    """Update the mutable columns of existing lines and insert new lines, without deleting any.

    Return the keys of the incoming lines and the `action` taken.
    """
    lines = feed.priced_lines(feed.latest_orders(copies), rates)
    incoming_df = materialize(
        star.FACT_SALES.with_missing_columns(lines).select(
            *star.FACT_SALES.schema.names, "updated_at"
        )
    )
    stored_df = warehouse.read_matching(star.FACT_SALES, incoming_df.select("order_id"))
    aligned_df = star.FACT_SALES.with_missing_columns(stored_df)
    matched_df = aligned_df.join(incoming_df, list(LINE_KEY), "left_semi")
    target_df = matched_df.unionByName(incoming_df.limit(0), allowMissingColumns=True)
    source_df = incoming_df.unionByName(matched_df.limit(0), allowMissingColumns=True)
    merged_df = materialize(
        merge.upsert(target_df, source_df, LINE_KEY, update=MUTABLE_FACT_COLUMNS)
    )
    inserted_df = _assign_surrogate_keys(
        warehouse, merged_df.where("action = 'inserted'")
    )
    upserted_df = (
        merged_df.where("action != 'inserted'").unionByName(inserted_df).drop("action")
    )
    warehouse.replace(star.FACT_SALES, upserted_df, merged_df.select(*LINE_KEY))
    return merged_df.select(*LINE_KEY, "action")


def version_customers(warehouse: Warehouse, copies: DataFrame) -> None:
    """Expire the current version and add a new one on each customer segment change (SCD Type 2)."""
    dim_customer = warehouse.read(star.DIM_CUSTOMER)
    changed_df = materialize(customer_merge.segment_change_rows(dim_customer, copies))
    warehouse.replace(star.DIM_CUSTOMER, changed_df, changed_df.select("customer_key"))


def correct_products(warehouse: Warehouse, copies: DataFrame) -> DataFrame:
    """Overwrite names and categories (SCD Type 1). Return changed ids and the `action` taken."""
    merged_df = products.apply_corrections(
        warehouse.read(star.DIM_PRODUCT), feed.explode_lines(copies)
    )
    changed_df = materialize(merged_df.where("action != 'kept'"))
    warehouse.replace(
        star.DIM_PRODUCT, changed_df.drop("action"), changed_df.select("product_id")
    )
    return changed_df.select("product_id", "action")


def repair_customers(warehouse: Warehouse, copies: DataFrame) -> DataFrame:
    """Upsert orders and rebuild the affected customers' history. Return the changed versions."""
    orders = warehouse.read(star.ORDERS)
    dim_customer = warehouse.read(star.DIM_CUSTOMER)
    incoming_df = materialize(
        to_order_headers(warehouse, feed.latest_orders(copies.drop("line_items")))
    )
    order_ids = incoming_df.select("order_id")
    affected_customers = materialize(
        customer_merge.affected_customers(orders, incoming_df)
    )
    rebuilt_versions = customer_merge.rebuilt_versions(
        dim_customer,
        merge.replace_by_key(orders, incoming_df, order_ids),
        affected_customers,
        tracked_attributes(warehouse),
    )
    stored_versions = dim_customer.join(affected_customers, "customer_id", "left_semi")
    differences = materialize(
        customer_merge.version_differences(stored_versions, rebuilt_versions)
    )
    # Write the dimension first: a rerun needs the old orders to identify the affected customers.
    warehouse.replace(star.DIM_CUSTOMER, rebuilt_versions, affected_customers)
    warehouse.replace(star.ORDERS, incoming_df, order_ids)
    return differences


def restate_monthly_report(
    warehouse: Warehouse, copies: DataFrame, report_dir: str, rates: Rates = USD_RATES
) -> DataFrame:
    """Reload the batch's facts and republish the monthly report. Return the changes per month."""
    latest_orders = materialize(feed.latest_orders(copies))
    stored_df = warehouse.read(star.FACT_SALES)
    incoming_df = feed.priced_lines(latest_orders, rates)
    restated_months = materialize(
        reports.restate_months(
            facts.delivered(stored_df), latest_orders, facts.delivered(incoming_df)
        )
    )
    reload_facts(warehouse, latest_orders, rates)
    report = restated_months.where("has_revenue_after").select(
        "sales_month", F.col("revenue_after").alias("total_revenue_usd")
    )
    write_csv(report.orderBy("sales_month"), report_path(report_dir, "monthly_revenue"))
    return restated_months.drop("has_revenue_after")


def _assign_surrogate_keys(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    max_fact_id = warehouse.greatest_key(star.FACT_SALES, "fact_sales_id")
    return number_rows(lines, LINE_KEY, "fact_sales_id", after=max_fact_id)
