"""Daily load job: apply daily feed batches, skip stale records and track every record's outcome.

Records are classified against the existing orders, which the run then modifies. To allow recovery,
changes are staged first, and each run applies any staged changes not yet recorded in the ledger.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import star
from ordermart.functions.money import USD_RATES, Rates, or_zero
from ordermart.jobs import store
from ordermart.operators import feed
from ordermart.operators.facts import DELIVERED
from ordermart.operators.merge import keep_last_by_key
from ordermart.operators.ordered import OrderedGroups, max_before
from ordermart.session import materialize, run_concurrently
from ordermart.sources.warehouse import Table, Warehouse

RECORD_KINDS = ("new", "replacing", "stale", "rejected")
ARRIVAL_ORDER_COLUMNS = ("batch_date", "feed_id")

_CLASSIFIED_RECORDS = Table("_daily_load/copies", "feed_id BIGINT, kind STRING")
_LEDGER_ENTRIES = replace(star.DELIVERY_LEDGER, name="_daily_load/entries")

# Leave precision headroom for a carry, so addition and subtraction do not reduce the scale.
_REVENUE_TYPE = "DECIMAL(36,14)"


def load_daily_batches(
    warehouse: Warehouse, feed_records: DataFrame, rates: Rates = USD_RATES
) -> None:
    """Load the daily feed batches missing from `delivery_ledger` and record them there.

    A record is 'rejected' if it has no order id and 'stale' if it was updated before the stored
    order; both go to `skipped_copies`. Any other record immediately becomes the current order. Each
    batch date is processed once; `sync.backfill` handles late-arriving records for that date.
    """
    _apply_staged_changes(warehouse, rates)
    processed_batches = warehouse.read(star.DELIVERY_LEDGER)
    pending_records = materialize(
        feed.drop_redeliveries(
            feed_records.join(processed_batches, "batch_date", "left_anti")
        )
    )
    if pending_records.isEmpty():
        return
    classified_records = materialize(
        _classify_records(
            pending_records,
            store.get_stored_order_states(warehouse, pending_records),
            rates,
        )
    )
    warehouse.overwrite(
        _CLASSIFIED_RECORDS,
        pending_records.join(classified_records.select("feed_id", "kind"), "feed_id"),
    )
    warehouse.overwrite(
        _LEDGER_ENTRIES,
        _build_ledger_entries(classified_records, warehouse.read(star.FACT_SALES)),
    )
    _apply_staged_changes(warehouse, rates)


def _classify_records(
    feed_records: DataFrame, stored_states: DataFrame, rates: Rates
) -> DataFrame:
    """Assign each record a `kind` and compute its fact count and delivered revenue deltas."""
    # An order's current state at any point is the running maximum of its state structs.
    revenue = _delivered_revenue("revenue_usd").alias("revenue")
    state = F.struct("updated_at", *ARRIVAL_ORDER_COLUMNS, "line_count", revenue)
    states = materialize(
        feed.with_totals(feed_records, rates)
        .unionByName(stored_states, allowMissingColumns=True)
        .select("order_id", *ARRIVAL_ORDER_COLUMNS, state.alias("new"))
    )
    states_by_order = OrderedGroups.of(states, ["order_id"], ARRIVAL_ORDER_COLUMNS)
    scan_result = states_by_order.scan(old=max_before(F.col("new")))
    kind = (
        F.when(F.isnull("order_id"), "rejected")
        .when(F.isnull("old"), "new")
        .when(F.col("new") < F.col("old"), "stale")
        .otherwise("replacing")
    )
    deltas = (
        F.when(_is_accepted(), F.col(f"new.{name}") - or_zero(f"old.{name}")).alias(
            name
        )
        for name in ("line_count", "revenue")
    )
    classified_records = scan_result.rows.where("feed_id IS NOT NULL").withColumn(
        "kind", kind
    )
    return classified_records.select(*ARRIVAL_ORDER_COLUMNS, "kind", *deltas)


def _build_ledger_entries(classified_records: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the ledger entries in a single partition, which is safe with only one row per batch date."""
    fact_count, revenue = facts.agg(
        F.count("*"), or_zero(F.sum(_delivered_revenue("line_revenue_usd")))
    ).first()

    def running_total(name: str, initial_value: object) -> Column:
        cumulative_sum = or_zero(F.sum(name).over(Window.orderBy("batch_date")))
        return cumulative_sum.cast(_REVENUE_TYPE) + F.lit(initial_value).cast(
            _REVENUE_TYPE
        )

    daily_totals = classified_records.groupBy("batch_date").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
            for kind in RECORD_KINDS
        ),
        F.sum("line_count").alias("fact_count"),
        F.sum("revenue").alias("delivered_revenue"),
    )
    initial_values = {"fact_count": fact_count, "delivered_revenue": revenue}
    return daily_totals.withColumns(
        {name: running_total(name, value) for name, value in initial_values.items()}
    )


def _apply_staged_changes(warehouse: Warehouse, rates: Rates) -> None:
    ledger_entries = warehouse.read(_LEDGER_ENTRIES)
    if ledger_entries.join(
        warehouse.read(star.DELIVERY_LEDGER), "batch_date", "left_anti"
    ).isEmpty():
        return
    classified_records = warehouse.read(_CLASSIFIED_RECORDS)
    orders = materialize(
        keep_last_by_key(
            classified_records.where(_is_accepted()).drop("kind"),
            "order_id",
            ARRIVAL_ORDER_COLUMNS,
        )
    )
    skipped_records = classified_records.where(~_is_accepted()).withColumnRenamed(
        "kind", "reason"
    )
    skipped_table = star.SKIPPED_COPIES
    run_concurrently(
        warehouse.spark,
        lambda: store.replace_orders(
            warehouse, *store.stage_feed_records(warehouse, orders, rates)
        ),
        lambda: warehouse.append_new(
            skipped_table, skipped_table.declared_part(skipped_records), ["feed_id"]
        ),
    )
    warehouse.append_new(star.DELIVERY_LEDGER, ledger_entries, ["batch_date"])


def _is_accepted() -> Column:
    return F.col("kind").isin("new", "replacing")


def _delivered_revenue(amount_col: str) -> Column:
    return or_zero(F.when(F.col("status") == DELIVERED, F.col(amount_col))).cast(
        _REVENUE_TYPE
    )
