"""Dashboard job: compute headline KPIs and chart data from the published reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.publish import read_reports
from ordermart.operators import dashboard
from ordermart.operators.reports import Reports
from ordermart.session import configure, run_concurrently
from ordermart.sources.csv_files import write_csv

PANELS: dict[str, Callable[[Reports], DataFrame]] = {
    "headline": dashboard.headline,
    "panel_totals": dashboard.report_totals,
    "monthly_series": lambda reports: reports["monthly_revenue"].orderBy("sales_month"),
    "best_products": lambda reports: dashboard.best_products(reports["top_products"]),
    "best_customers": lambda reports: dashboard.best_customers(
        reports["customer_rank"]
    ),
    "leaderboard": lambda reports: dashboard.leaderboard(reports["customer_rank"]),
    "segment_channel_grid": lambda reports: dashboard.segment_channel_grid(
        reports["revenue_by_segment_channel"]
    ).orderBy("segment_pos", "channel_pos"),
}


def refresh_dashboard(
    spark: SparkSession, report_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Write each panel's data as CSV and return the headline KPIs.

    `panel_dir` defaults to `<report_dir>/dashboard`. If a report is missing a required column,
    `ReportFormatError` is raised with the file name before any panel is overwritten.
    """
    reports = read_reports(configure(spark), report_dir)
    output_dir = panel_dir or f"{report_dir}/dashboard"

    def write_panel(name: str) -> None:
        write_csv(PANELS[name](reports), f"{output_dir}/{name}.csv")

    run_concurrently(spark, *(partial(write_panel, name) for name in PANELS))
    return dashboard.headline(reports)
