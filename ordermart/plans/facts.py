"""Queries that build the sales facts from flat headers and lines."""

from pyspark.sql import DataFrame, SparkSession

from ordermart import star
from ordermart.operators import customers, facts, marts, products
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import new_scratch_path
from ordermart.sources.csv_files import read_csv, write_csv
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import Warehouse

_KEYED_MODEL = (
    "line_id",
    "fact_sales_id",
    *facts.BUSINESS_KEY,
    "total_order_line_value_usd",
)


def fact_sales_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one priced row per order line to `fact_sales` and return the stored table."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    line_facts = facts.line_facts(source.headers, source.lines).select(
        "line_id", *facts.FACT_COLUMNS
    )
    warehouse.overwrite(star.FACT_SALES, line_facts, identity="fact_sales_id")
    stored_facts = warehouse.read(star.FACT_SALES)
    return cast_decimals_to_double(
        stored_facts, "fact_sales_id", "line_id", *facts.FACT_COLUMNS
    )


def fact_hash_key_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts keyed by a hash of the business key, with line values including shipping."""
    return cast_decimals_to_double(
        facts.with_hash_key(_facts_with_line_value(spark, data_dir)), *_KEYED_MODEL
    )


def fact_sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with gapless IDs in business key order and line values including shipping."""
    line_facts = cast_decimals_to_double(_facts_with_line_value(spark, data_dir))
    return facts.with_sequence_key(line_facts).select(*_KEYED_MODEL)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, product count, revenue and value per order, counting shipping once."""
    source = SourceTables(spark, data_dir)
    return cast_decimals_to_double(
        facts.order_totals(source.headers, source.lines),
        *("order_id", "status", "line_count", "product_count"),
        *("revenue_usd", "shipping_usd", "order_value_usd"),
    )


def star_flat_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the facts joined to all dimensions to `star_extract.csv` and return its rows."""
    source = SourceTables(spark, data_dir)
    extract = marts.flat_extract(
        source.headers,
        source.lines,
        products.dim_product(source.lines),
        customers.latest_versions(source.headers),
    )
    path = f"{out_dir or new_scratch_path(spark)}/star_extract.csv"
    write_csv(extract, path)
    return read_csv(spark, path, cast_decimals_to_double(extract).schema)


def _facts_with_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    source = SourceTables(spark, data_dir)
    line_facts = facts.with_line_value(facts.line_facts(source.headers, source.lines))
    return line_facts.select(
        "line_id", *facts.BUSINESS_KEY, "total_order_line_value_usd"
    )
