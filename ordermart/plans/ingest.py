"""Queries on incoming orders: the archive of JSON exports and the typed feed."""

from pyspark.sql import DataFrame, SparkSession

from ordermart import star
from ordermart.jobs import load
from ordermart.operators import exports, feed
from ordermart.operators.facts import LINE_MEASURES
from ordermart.operators.skew import repartition_if_small
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import materialize
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import Warehouse

_LINE_COLUMNS = (
    "line_pos",
    "order_id",
    "product_id",
    "product_name",
    "category",
    *LINE_MEASURES,
)


def export_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each export's shape, verdict and record count; quarantine rejected exports as is."""
    parsed = exports.parse(_read_export_documents(spark, data_dir))
    validated = materialize(exports.drop_accepted_bodies(parsed).drop("orders"))
    Warehouse(spark, out_dir).overwrite(
        star.REJECTED_EXPORTS, exports.rejected(validated)
    )
    return exports.validate(validated)


def export_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened header row per order in each accepted export."""
    headers = exports.orders(exports.parse(_read_export_documents(spark, data_dir)))
    columns = (*star.ORDERS.schema.names, "sales_rep_id", "sales_rep_name")
    return cast_decimals_to_double(headers, "export_id", "order_pos", *columns)


def export_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines from accepted exports, priced in local currency and USD."""
    lines = exports.priced_lines(
        exports.orders(exports.parse(_read_export_documents(spark, data_dir)))
    )
    return cast_decimals_to_double(lines, "export_id", "order_pos", *_LINE_COLUMNS)


def export_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the exports to detect schema drift."""
    return exports.profile_fields(_read_export_documents(spark, data_dir))


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and overlapping orders per export to show what an insert-only load would miss."""
    return exports.delivery_overlap(
        exports.orders(exports.parse(_read_export_documents(spark, data_dir)))
    )


def dq_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the log of exported lines with category casing drift or a missing price."""
    warehouse = Warehouse(spark, out_dir)
    parsed = exports.parse(_read_export_documents(spark, data_dir))
    warehouse.overwrite(star.DQ_ISSUES, load.find_quality_issues(parsed))
    return warehouse.read(star.DQ_ISSUES)


def archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived exports into a warehouse, as in disaster recovery, and return the facts."""
    warehouse = Warehouse(spark, out_dir)
    load.load_archive(warehouse, SourceTables(spark, data_dir).exports)
    return cast_decimals_to_double(warehouse.read(star.FACT_SALES))


def feed_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and return the feed's lines, priced in local currency and USD."""
    lines = feed.priced_lines(
        feed.drop_redeliveries(SourceTables(spark, data_dir).feed)
    )
    return cast_decimals_to_double(lines, "feed_id", *_LINE_COLUMNS)


def _read_export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = SourceTables(spark, data_dir).exports
    return repartition_if_small(
        archive.select("export_id", "file_name", "body"), "export_id"
    )
