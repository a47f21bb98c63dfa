"""End-to-end tests that run the twelve sample orders through every batch job via the CLI."""

import csv
from datetime import date

import pytest

from ordermart import Warehouse, star
from ordermart.cli import main
from ordermart.operators import dashboard, reports, segments
from ordermart.operators.facts import delivered
from ordermart.plans.output import cast_decimals_to_double
from tests import sample_orders
from tests.support import collect_tuples, write_export


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("sample")
    export_path = write_export(
        root_dir, "year end.json", {"orders": sample_orders.build_export_orders()}
    )
    warehouse_args = ["--warehouse", f"{root_dir}/mart"]
    report_args = ["--reports", f"{root_dir}/reports"]
    assert main(["init", *warehouse_args]) == 0
    assert main(["load", "--exports", export_path, *warehouse_args]) == 0
    assert main(["model", *warehouse_args]) == 0
    assert main(["report", *warehouse_args, *report_args]) == 0
    assert main(["dashboard", *report_args]) == 0
    return root_dir


@pytest.fixture(scope="module")
def mart(spark, root):
    return Warehouse(spark, f"{root}/mart")


def read_published_report(root, report_name, *columns):
    """Read a report's rows in file order, as a non-Spark consumer would."""
    rows = []
    for part_file in sorted((root / "reports" / f"{report_name}.csv").glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += [
                " ".join(row[column] for column in columns)
                for row in csv.DictReader(file)
            ]
    return rows


def test_monthly_revenue(root):
    assert read_published_report(
        root, "monthly_revenue", "sales_month", "total_revenue_usd"
    ) == [
        "2024-01 1339.938",
        "2024-02 399.99",
        "2024-03 3046.3541",
        "2024-04 1709.898",
        "2024-05 1128.55896",
        "2024-07 2249.925",
        "2024-11 119.96",
    ]


def test_top_products(root):
    assert read_published_report(
        root, "top_products", "product_id", "revenue", "pct_share"
    ) == [
        "102 4709.843 47.12",
        "620 2840.72898 28.42",
        "501 1565.8956 15.67",
        "318 319.936 3.2",
        "207 307.77948 3.08",
        "415 89.99 0.9",
        "416 85.481 0.86",
        "214 74.97 0.75",
    ]


def test_historical_sales_are_attributed_to_current_segment(root):
    assert read_published_report(
        root, "revenue_by_segment_channel", "segment", "channel", "revenue"
    ) == [
        "Business Partner 5165.7981",
        "Business In-Store 2729.864",
        "Premium Online 1128.55896",
        "VIP Online 719.962",
        "Standard Online 130.481",
        "VIP In-Store 119.96",
    ]


def test_customer_rank(root):
    columns = ("revenue_rank", "full_name", "total_revenue", "order_count")
    assert read_published_report(root, "customer_rank", *columns) == [
        "1 Buyer 2187 3269.891 2",
        "2 Buyer 3301 2915.8731 1",
        "3 Buyer 6671 1709.898 1",
        "4 Buyer 7780 1128.55896 1",
        "5 Buyer 1042 839.922 3",
        "6 Buyer 4455 130.481 1",
    ]


def test_dashboard_metrics(root):
    columns = ("revenue_label", "top_product", "top_segment", "top_customer")
    headline = read_published_report(root, "dashboard/headline", *columns)
    assert headline == ["$9,995 Article 102 Business Buyer 2187"]
    totals = read_published_report(
        root, "dashboard/panel_totals", "total_revenue", "matches_monthly"
    )
    assert totals == ["9994.62406 true"] * 4
    top_products = read_published_report(
        root, "dashboard/best_products", "position", "revenue_label", "share_label"
    )
    assert top_products[0] == "1 $4,710 47.12%" and top_products[3] == "4 $320 3.20%"


def test_table_row_counts(mart):
    tables = (*star.STAR_SCHEMA, star.ORDER_LINES, star.FACT_SALES_ENRICHED)
    assert [mart.read(table).count() for table in tables] == [12, 20, 12, 8, 10, 20, 20]


def test_upgrade_to_vip_creates_new_scd2_version(mart):
    versions_df = (
        mart.read(star.DIM_CUSTOMER)
        .where("customer_id = '1042'")
        .orderBy("customer_key")
    )
    assert collect_tuples(
        versions_df, "segment", "effective_date", "expiration_date", "is_current"
    ) == [
        ("Premium", date(2024, 1, 5), date(2024, 11, 14), 0),
        ("VIP", date(2024, 11, 15), None, 1),
    ]


def test_revenue_by_segment_at_sale_time(mart):
    facts_df = delivered(mart.read(star.FACT_SALES))
    versions_df = mart.read(star.DIM_CUSTOMER)
    online_df = segments.revenue_at_sale_time(facts_df, versions_df).where(
        "channel = 'Online'"
    )
    assert collect_tuples(cast_decimals_to_double(online_df), "segment", "revenue") == [
        ("Premium", 1848.52096),
        ("Standard", 130.481),
    ]


def test_history_report_command_writes_reports(root):
    path_args = ["--warehouse", f"{root}/mart", "--reports", f"{root}/reports"]
    assert main(["history-report", "--as-of", "2024-11-14", *path_args]) == 0
    historical_revenue = read_published_report(
        root, "revenue_by_historical_segment", "segment", "channel", "revenue"
    )
    assert "Premium Online 1848.52096" in historical_revenue
    assert "1042 Premium" in read_published_report(
        root, "customers_as_of", "customer_id", "segment"
    )
    assert read_published_report(
        root, "date_drilldown", "level", "year", "month", "revenue"
    )[:4] == [
        "total   9994.62406",
        "year 2024  9994.62406",
        "quarter 2024  4786.2821",
        "month 2024 1 1339.938",
    ]


def test_product_shares_across_all_statuses(mart):
    shares_df = reports.product_shares(mart.read(star.FACT_SALES))
    assert sorted(collect_tuples(cast_decimals_to_double(shares_df))) == [
        ("102", 5309.823, 48.94),
        ("207", 424.75998, 3.92),
        ("214", 122.451, 1.13),
        ("318", 319.936, 2.95),
        ("415", 179.98, 1.66),
        ("416", 85.481, 0.79),
        ("501", 1565.8956, 14.43),
        ("620", 2840.72898, 26.18),
    ]


def test_data_quality_issues(mart):
    expected_detail = "Category casing drift product 416 in order order-06"
    assert collect_tuples(mart.read(star.DQ_ISSUES), "detail") == [(expected_detail,)]
    variants = ["Sports", "Sports & Fitness"]
    conflicts = sorted(collect_tuples(mart.read(star.DQ_CATEGORY_CONFLICTS)))
    assert conflicts == [("207", variants, 2), ("214", variants, 2)]


def test_key_integrity_audit_passes(mart):
    assert main(["audit", "--warehouse", mart.location]) == 0


def test_sql_command_shows_shipping_cost_repeated_per_fact_row(mart, capsys):
    statement = "SELECT sum(shipping_cost_usd) FROM fact_sales"
    assert main(["sql", "--warehouse", mart.location, statement]) == 0
    assert "217.0668" in capsys.readouterr().out
