"""Queries that build the date, product and customer dimensions and join facts to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart import star
from ordermart.jobs.dimensions import add_geography, store_model
from ordermart.operators import calendar, customers, facts, products, quality, segments
from ordermart.operators.customer_merge import mend_intervals
from ordermart.operators.customers import NAME_AND_SEGMENT, ATTRIBUTES_WITH_GEOGRAPHY
from ordermart.plans.output import cast_decimals_to_double
from ordermart.session import materialize
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import Warehouse

SNAPSHOT_DAY = date(2024, 6, 30)


def dimension_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three dimensions and return the stored facts with their customer surrogate keys."""
    warehouse = Warehouse(spark, out_dir)
    _build_star_schema(warehouse, SourceTables(spark, data_dir))
    return cast_decimals_to_double(
        warehouse.read(star.FACT_SALES_ENRICHED),
        *("line_id", "order_id", "customer_id", "product_id", "order_date"),
        *("line_revenue_usd", "status", "channel", "customer_key"),
    )


def warehouse_geography_upgrade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add geography to the customer dimension; return revenue by historical and current location."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.exists(star.ORDERS):
        _build_star_schema(warehouse, source)
        warehouse.overwrite(star.ORDERS, facts.with_order_defaults(source.headers))
    add_geography(warehouse)
    sales = facts.delivered(warehouse.read(star.FACT_SALES_ENRICHED))
    return cast_decimals_to_double(
        segments.revenue_by_geography(sales, warehouse.read(star.DIM_CUSTOMER))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct dates in the facts."""
    source = SourceTables(spark, data_dir)
    return calendar.dim_date(facts.order_facts(source.headers, source.lines))


def category_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category value with its normalised label and order line count."""
    return quality.category_variants(SourceTables(spark, data_dir).lines)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with one name and one canonical category per product."""
    return products.dim_product(SourceTables(spark, data_dir).lines)


def dim_product_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build placeholder products for the legacy facts, whose staged lines no longer exist."""
    return products.placeholder_products(SourceTables(spark, data_dir).legacy_facts)


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension with one version per distinct customer, name and segment."""
    return customers.dim_customer(SourceTables(spark, data_dir).headers)


def dim_customer_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one SCD Type 2 version per name or segment change, including reverts to prior values."""
    headers = SourceTables(spark, data_dir).headers
    observations = customers.extract_observations(headers, NAME_AND_SEGMENT, "order_id")
    return customers.change_history(observations, NAME_AND_SEGMENT, tiebreak="order_id")


def dim_customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer versions that also track region, city and country."""
    return customers.dim_customer(
        SourceTables(spark, data_dir).headers, ATTRIBUTES_WITH_GEOGRAPHY
    )


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current name and segment."""
    return customers.latest_versions(SourceTables(spark, data_dir).headers)


def customers_as_of(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each customer's name and segment as of `day`."""
    versions = customers.effective_versions(SourceTables(spark, data_dir).headers)
    return customers.as_of(versions, day).drop("is_current")


def customer_previous_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current and previous segment."""
    return customers.previous_segments(SourceTables(spark, data_dir).headers)


def legacy_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each legacy fact to the first legacy customer version valid on its order date."""
    source = SourceTables(spark, data_dir)
    return customers.with_version(
        source.legacy_facts.select("fact_sales_id", "customer_id", "order_date_key"),
        source.legacy_customers,
        ["customer_key", "segment"],
        spread_by="fact_sales_id",
    )


def legacy_customers_mended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair validity overlaps, gaps and current flags in the legacy customer dimension."""
    return mend_intervals(SourceTables(spark, data_dir).legacy_customers)


def _build_star_schema(warehouse: Warehouse, source: SourceTables) -> None:
    sales = facts.line_facts(source.headers, source.lines).select(
        "line_id", *facts.FACT_COLUMNS
    )
    store_model(warehouse, source.headers, source.lines, materialize(sales))
