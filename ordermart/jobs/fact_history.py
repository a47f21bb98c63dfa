"""Fact history: tracks every version of an order's facts for audits and reruns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import star
from ordermart.functions.money import USD_RATES, Rates
from ordermart.operators import facts, feed
from ordermart.operators.ordered import OrderedGroups, following, total_before
from ordermart.session import materialize
from ordermart.sources.warehouse import Warehouse


def start_history(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame, rates: Rates = USD_RATES
) -> None:
    """Overwrite the history with version 1 of every order, built from flat header and line tables."""
    line_facts = facts.line_facts(headers, facts.with_line_positions(lines), rates)
    warehouse.overwrite(
        star.FACT_VERSIONS, star.FACT_VERSIONS.declared_part(line_facts)
    )
    initial_versions = headers.withColumn("version_no", F.lit(1))
    warehouse.overwrite(
        star.ORDER_VERSIONS, star.ORDER_VERSIONS.declared_part(initial_versions)
    )


def append_versions(
    warehouse: Warehouse, feed_records: DataFrame, rates: Rates = USD_RATES
) -> None:
    """Idempotently add each feed record as a version, regardless of arrival order or batching.

    Facts are append-only. A new record updates only its predecessor's narrow order-version row.
    """
    valid_records = feed_records.where("order_id IS NOT NULL").withColumnRenamed(
        "batch_date", "loaded_on"
    )
    incoming = materialize(feed.drop_redeliveries(valid_records))
    lines = star.FACT_VERSIONS.declared_part(feed.priced_lines(incoming, rates))
    warehouse.append_new(star.FACT_VERSIONS, lines, ["feed_id", "line_pos"])

    affected_order_ids = incoming.select("order_id").distinct()
    stored_versions = materialize(
        warehouse.read(star.ORDER_VERSIONS).join(
            affected_order_ids, "order_id", "left_semi"
        )
    )
    columns = ("order_id", "feed_id", "loaded_on")
    all_versions = (
        stored_versions.select(*columns).union(incoming.select(*columns)).distinct()
    )
    scan_result = OrderedGroups.of(all_versions, ["order_id"], ["feed_id"]).scan(
        earlier=total_before(F.lit(1)), later=following("loaded_on")
    )
    versions = scan_result.rows.withColumns(
        {"version_no": F.col("earlier") + 1, "replaced_on": F.col("later.loaded_on")}
    )
    changed_versions = materialize(
        versions.select(*stored_versions.columns).subtract(stored_versions)
    )
    warehouse.replace(
        star.ORDER_VERSIONS,
        changed_versions,
        changed_versions.select("order_id", "version_no"),
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per line of each order version, with its load and replacement dates."""
    join_key = F.struct("order_id", "feed_id")
    versions = warehouse.read(star.ORDER_VERSIONS).select(
        join_key.alias("copy"), "version_no", "replaced_on"
    )
    lines = warehouse.read(star.FACT_VERSIONS).withColumn("copy", join_key)
    return lines.join(versions, "copy").select(
        *(
            "order_id",
            "version_no",
            "line_pos",
            "product_id",
            "order_date_key",
            "status",
        ),
        *("line_revenue_usd", "loaded_on", "replaced_on"),
    )


def facts_after(warehouse: Warehouse, batch_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the facts as of `batch_date`, inclusive."""
    is_loaded = F.isnull("loaded_on") | (F.col("loaded_on") <= batch_date)
    is_not_replaced = F.isnull("replaced_on") | (F.col("replaced_on") > batch_date)
    return (
        read_history(warehouse).where(is_loaded & is_not_replaced).drop("replaced_on")
    )
