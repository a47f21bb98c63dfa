"""Load job: ingest JSON export files into the order, line and sales fact tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart import star
from ordermart.functions.money import USD_RATES, Rates
from ordermart.jobs import store
from ordermart.jobs.store import LINEAGE_COLUMNS
from ordermart.operators import exports, quality
from ordermart.operators.skew import repartition_if_small
from ordermart.session import materialize, run_concurrently
from ordermart.sources.export_files import DELIVERY_NUMBER_PATTERN, read_documents
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARRIVAL_ORDER_COLUMNS = (*LINEAGE_COLUMNS, "part", "order_pos")


@dataclass(frozen=True)
class LoadRules:
    """Configuration options for a load."""

    rates: Rates = field(default_factory=lambda: USD_RATES)
    # Disabled by default, since an order can legitimately list the same product twice.
    drop_duplicate_lines: bool = False
    # A regular expression that matches the delivery number in a file's name.
    numbering: str = DELIVERY_NUMBER_PATTERN


DEFAULT_LOAD_RULES = LoadRules()


def load_exports(
    warehouse: Warehouse, export_path: str, rules: LoadRules = DEFAULT_LOAD_RULES
) -> None:
    """Load the export files at `export_path`; raise `FileNotFoundError` if it does not exist."""
    load_documents(
        warehouse, read_documents(warehouse.spark, export_path, rules.numbering), rules
    )


def load_archive(
    warehouse: Warehouse, archive: DataFrame, rules: LoadRules = DEFAULT_LOAD_RULES
) -> None:
    """Load exports archived as rows of `export_id`, `file_name`, `received_at` and `body`."""
    documents = repartition_if_small(
        archive.select(*LINEAGE_COLUMNS, "body"), "export_id"
    )
    load_documents(warehouse, documents.withColumn("part", F.lit(0)), rules)


def load_documents(
    warehouse: Warehouse, documents: DataFrame, rules: LoadRules = DEFAULT_LOAD_RULES
) -> None:
    """Validate documents, upsert their orders and replace those orders' lines and facts.

    Rejected documents are skipped entirely and quarantined in `rejected_exports`. That table,
    `stale_export_copies` and the data quality log `dq_issues` are overwritten on each run.
    """
    parsed_docs = parse_and_materialize(documents)
    run_concurrently(
        warehouse.spark,
        lambda: store_documents(
            warehouse, parsed_docs, rules, partial(_log_stale, warehouse)
        ),
        lambda: warehouse.overwrite(star.DQ_ISSUES, find_quality_issues(parsed_docs)),
        lambda: quarantine_rejected(warehouse, parsed_docs),
    )


def parse_and_materialize(documents: DataFrame) -> DataFrame:
    """Parse documents and materialize the result so downstream steps do not reparse them."""
    return materialize(exports.drop_accepted_bodies(exports.parse(documents)))


def find_quality_issues(parsed_docs: DataFrame) -> DataFrame:
    """Return data quality issues for all lines of accepted documents, including superseded records."""
    lines = exports.priced_lines(exports.orders(parsed_docs))
    return quality.line_issues(lines, ["export_id", "order_pos", "line_pos"])


def quarantine_rejected(warehouse: Warehouse, parsed_docs: DataFrame) -> None:
    """Write rejected documents unchanged to the quarantine table and log a warning per verdict."""
    warehouse.overwrite(
        star.REJECTED_EXPORTS, exports.rejected(parsed_docs).hint("rebalance")
    )
    quarantine_path = warehouse.path(star.REJECTED_EXPORTS)
    verdict_counts = (
        warehouse.read(star.REJECTED_EXPORTS)
        .where("piece = 0")
        .groupBy("verdict")
        .count()
    )
    for verdict, count in sorted(verdict_counts.collect()):
        log.warning(
            "%d export document(s) rejected as %s; see %s",
            count,
            verdict,
            quarantine_path,
        )


def store_documents(
    warehouse: Warehouse,
    parsed_docs: DataFrame,
    rules: LoadRules,
    log_stale: Callable[[DataFrame], None],
) -> None:
    """Upsert the latest record for each order, or log it as stale if the stored order is newer."""
    latest_records = _get_latest_records(exports.orders(parsed_docs))
    classified_records = materialize(
        _with_staleness(latest_records, warehouse.read(star.ORDERS))
    )
    orders = classified_records.where("kept_from IS NULL").drop("kept_from")
    stale = star.STALE_EXPORT_COPIES.declared_part(
        classified_records.where("kept_from IS NOT NULL")
    )
    headers = orders.drop("line_items", "part", "order_pos")
    (staged_orders, staged_lines), _ = run_concurrently(
        parsed_docs.sparkSession,
        lambda: store.stage_orders(
            warehouse,
            headers,
            exports.priced_lines(orders, rules.rates),
            ARRIVAL_ORDER_COLUMNS,
        ),
        lambda: log_stale(stale),
    )
    if rules.drop_duplicate_lines:
        staged_lines = _deduplicate_lines(warehouse, staged_lines)
    store.replace_orders(warehouse, staged_orders, staged_lines)


def _deduplicate_lines(warehouse: Warehouse, staged_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by order, product and loaded unit price, and log the duplicates."""
    lines = staged_lines.withColumn("unit_price", F.col("unit_price_local"))
    deduplicated_lines = materialize(quality.deduplicate_lines(lines))
    warehouse.overwrite(
        star.DQ_DUPLICATE_LINES, quality.duplicate_issues(lines, deduplicated_lines)
    )
    return deduplicated_lines


def _log_stale(warehouse: Warehouse, stale: DataFrame) -> None:
    table = star.STALE_EXPORT_COPIES
    warehouse.overwrite(table, stale)
    if count := warehouse.read(table).count():
        log.warning(
            "%d order(s) are stored in a later state; see %s",
            count,
            warehouse.path(table),
        )


def _is_later(left: Column, right: Column) -> Column:
    """Return whether `left` is later, by `export_id` (if both have one), arrival time, then file name."""

    def sort_key(lineage: Column) -> Column:
        both_have_ids = left["export_id"].isNotNull() & right["export_id"].isNotNull()
        export_id = F.when(both_have_ids, lineage["export_id"]).alias("number")
        return F.struct(
            export_id, *(lineage[name].alias(name) for name in LINEAGE_COLUMNS[1:])
        )

    return sort_key(left) > sort_key(right)


def _get_latest_records(records: DataFrame) -> DataFrame:
    def latest_where(condition: Column) -> Column:
        return F.max_by(
            F.struct("*"), F.when(condition, F.struct(*ARRIVAL_ORDER_COLUMNS))
        )

    latest_by_id = F.col("numbered")
    latest_by_time = F.col("timed")
    use_latest_by_time = latest_by_id.isNull() | (
        latest_by_time.isNotNull() & _is_later(latest_by_time, latest_by_id)
    )
    return (
        records.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            latest_where(F.isnotnull("export_id")).alias("numbered"),
            latest_where(F.isnull("export_id")).alias("timed"),
        )
        .select(
            F.when(use_latest_by_time, latest_by_time)
            .otherwise(latest_by_id)
            .alias("copy")
        )
        .select("copy.*")
    )


def _with_staleness(records: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Add `kept_from`, the source of the stored order if it is newer than the incoming record.

    Reloading the export that is already stored is not treated as stale, so an interrupted load can
    be retried, unless the feed has since updated the order.
    """
    if "export_id" not in stored_orders.columns:
        return records.withColumn("kept_from", F.lit(None).cast("string"))
    empty_lineage = records.select(*LINEAGE_COLUMNS, F.lit(0).alias("feed_id")).limit(0)
    stored_lineage = stored_orders.unionByName(
        empty_lineage, allowMissingColumns=True
    ).select("order_id", F.struct(*LINEAGE_COLUMNS, "feed_id").alias("_stored"))
    incoming = F.struct(*LINEAGE_COLUMNS)
    stored = F.col("_stored")
    is_same_export = stored["export_id"] == F.col("export_id")
    is_superseded_by_feed = stored["feed_id"].isNotNull() & (
        is_same_export | ~_is_later(incoming, stored)
    )
    kept_from = F.when(is_superseded_by_feed, "feed").when(
        _is_later(stored, incoming), stored["file_name"]
    )
    joined = records.join(stored_lineage, "order_id", "left")
    return joined.withColumn("kept_from", kept_from).drop("_stored")
