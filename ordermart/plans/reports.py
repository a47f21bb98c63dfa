"""Queries for the revenue reports and the dashboard built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs import load, publish
from ordermart.jobs.dashboard import refresh_dashboard
from ordermart.jobs.dimensions import build_dimensions
from ordermart.operators import customers, dashboard, products, reports, segments
from ordermart.operators.facts import delivered
from ordermart.operators.merge import replace_by_key
from ordermart.plans.dimensions import SNAPSHOT_DAY
from ordermart.plans.output import cast_decimals_to_double
from ordermart.plans.sales import SalesDatasets
from ordermart.session import materialize, run_concurrently, new_scratch_path
from ordermart.sources.warehouse import Warehouse


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue per month, sorted by month."""
    return cast_decimals_to_double(
        reports.monthly_revenue(SalesDatasets(spark, data_dir).delivered_orders)
    )


def monthly_revenue_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delivered revenue across the legacy and current facts.

    Current data takes precedence for orders that appear in both.
    """
    sales = SalesDatasets(spark, data_dir)
    legacy_df, current_df = (
        df.select(*reports.ORDER_INPUT_COLUMNS)
        for df in (delivered(sales.legacy_facts), sales.delivered_orders)
    )
    merged_df = replace_by_key(legacy_df, current_df, sales.headers.select("order_id"))
    return cast_decimals_to_double(reports.monthly_revenue(merged_df))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's delivered revenue and share of the total, highest revenue first."""
    return cast_decimals_to_double(
        _build_product_report(SalesDatasets(spark, data_dir))
    )


def revenue_by_segment_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by current customer segment and channel."""
    return cast_decimals_to_double(
        _build_segment_report(SalesDatasets(spark, data_dir))
    )


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by delivered revenue, with their order counts."""
    return cast_decimals_to_double(
        _build_customer_report(SalesDatasets(spark, data_dir))
    )


def product_share_all_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of revenue across all order statuses."""
    shares_df = reports.product_shares(SalesDatasets(spark, data_dir).all_lines)
    return cast_decimals_to_double(
        shares_df.withColumnRenamed("revenue", "product_revenue")
    )


def revenue_by_historical_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by channel and customer segment as of the order date."""
    sales = SalesDatasets(spark, data_dir)
    versions_df = customers.effective_versions(sales.headers)
    return cast_decimals_to_double(
        segments.revenue_at_sale_time(sales.delivered_orders, versions_df)
    )


def date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered revenue and order counts by month, quarter and year, with a grand total."""
    return cast_decimals_to_double(
        reports.date_drilldown(SalesDatasets(spark, data_dir).delivered_orders)
    )


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by delivered revenue, with their chart labels."""
    return cast_decimals_to_double(
        dashboard.best_products(_build_product_report(SalesDatasets(spark, data_dir)))
    )


def top_ten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by delivered revenue."""
    sales = SalesDatasets(spark, data_dir)
    totals_df = reports.customer_totals(sales.delivered_orders, sales.current_customers)
    return cast_decimals_to_double(dashboard.best_customers(totals_df))


def segment_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled segment-by-channel revenue grid, with sort positions for both axes."""
    return cast_decimals_to_double(
        dashboard.segment_channel_grid(
            _build_segment_report(SalesDatasets(spark, data_dir))
        )
    )


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's delivered revenue per current segment, summed across channels."""
    return cast_decimals_to_double(
        dashboard.segment_totals(_build_segment_report(SalesDatasets(spark, data_dir)))
    )


def customer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's leaderboard of valid customers, labelled by rank and name."""
    return cast_decimals_to_double(
        dashboard.leaderboard(_build_customer_report(SalesDatasets(spark, data_dir)))
    )


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of the four reports, each reconciled against the monthly report."""
    sales = SalesDatasets(spark, data_dir)
    orders_df, customers_df, product_report_df = run_concurrently(
        spark,
        lambda: materialize(
            sales.delivered_orders.select(*reports.ORDER_INPUT_COLUMNS)
        ),
        lambda: materialize(sales.current_customers),
        lambda: _build_product_report(sales),
    )
    reports_by_name = {
        "monthly_revenue": reports.monthly_revenue(orders_df),
        "top_products": product_report_df,
        "revenue_by_segment_channel": reports.revenue_by_segment_channel(
            orders_df, customers_df
        ),
        "customer_rank": reports.customer_totals(orders_df, customers_df),
    }
    return cast_decimals_to_double(dashboard.report_totals(reports_by_name))


def report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four reports as CSV, and return their rows as read back from the files."""
    report_dir = _publish(SalesDatasets(spark, data_dir), out_dir)
    return cast_decimals_to_double(
        reports.stack_reports(publish.read_reports(spark, report_dir))
    )


def history_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Load archived exports, build dimensions, then publish and read back historical reports."""
    warehouse = Warehouse(spark, out_dir)
    report_dir = f"{warehouse.location}/reports"
    load.load_archive(warehouse, SalesDatasets(spark, data_dir).exports)
    build_dimensions(warehouse)
    publish.publish_history_reports(warehouse, as_of, report_dir)
    published_reports = publish.read_reports(
        spark, report_dir, reports.HISTORICAL_REPORTS
    )
    return cast_decimals_to_double(reports.stack_historical_reports(published_reports))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the reports, refresh each panel's data from the files and return the summary KPIs."""
    return cast_decimals_to_double(
        refresh_dashboard(spark, _publish(SalesDatasets(spark, data_dir), out_dir))
    )


def _publish(sales: SalesDatasets, out_dir: str | None) -> str:
    report_dir = out_dir or new_scratch_path(sales.spark)
    orders_df, customers_df = run_concurrently(
        sales.spark,
        lambda: materialize(
            sales.delivered_orders.select(*reports.ORDER_INPUT_COLUMNS)
        ),
        lambda: materialize(sales.current_customers),
    )
    product_names_df = products.product_names(sales.lines)
    publish.write_reports(
        orders_df, sales.delivered_lines, product_names_df, customers_df, report_dir
    )
    return report_dir


def _build_product_report(sales: SalesDatasets) -> DataFrame:
    return reports.top_products(
        sales.delivered_lines, products.product_names(sales.lines)
    )


def _build_segment_report(sales: SalesDatasets) -> DataFrame:
    return reports.revenue_by_segment_channel(
        sales.delivered_orders, sales.current_customers
    )


def _build_customer_report(sales: SalesDatasets) -> DataFrame:
    return reports.customer_rank(sales.delivered_orders, sales.current_customers)
