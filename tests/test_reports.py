"""Tests for report edge cases, row ordering and CSV I/O."""

from datetime import date
from decimal import Decimal

import pytest

from ordermart.cli import main
from ordermart.functions.money import USD_AMOUNT_TYPE
from ordermart.operators import reports
from ordermart.plans import reports as queries
from ordermart.sources.csv_files import (
    ReportFormatError,
    read_csv,
    read_report,
    write_csv,
)
from tests.support import assert_same_rows, frame, collect_tuples

FACT_SCHEMA = f"""order_id STRING, customer_id STRING, product_id STRING, order_date_key DATE,
    channel STRING, line_revenue_usd {USD_AMOUNT_TYPE}"""
CUSTOMER_SCHEMA = "customer_id STRING, full_name STRING, segment STRING"


def make_facts_df(spark, column, *value_revenue_pairs):
    rows = [
        {column: value, "line_revenue_usd": Decimal(usd)}
        for value, usd in value_revenue_pairs
    ]
    return frame(spark, FACT_SCHEMA, rows)


def test_equal_decimal_totals_share_a_rank(spark):
    facts_df = make_facts_df(
        spark, "customer_id", ("b", "0.1"), ("b", "0.2"), ("a", "0.3"), ("c", "0.1")
    )
    ranked_df = reports.customer_rank(facts_df, frame(spark, CUSTOMER_SCHEMA, []))
    assert collect_tuples(ranked_df, "customer_id", "revenue_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_products_missing_from_dimension_are_grouped_into_one_row(spark):
    facts_df = make_facts_df(
        spark, "product_id", ("x", 1), ("y", 2), (None, 3), ("known", 4)
    )
    products_df = frame(
        spark, "product_id STRING, product_name STRING", [("known", "Kite")]
    )
    report_df = reports.top_products(facts_df, products_df)
    assert collect_tuples(report_df) == [(None, None, 6, 60), ("known", "Kite", 4, 40)]


def test_share_is_null_when_total_is_zero(spark):
    shares_df = reports.product_shares(
        make_facts_df(spark, "product_id", ("x", 5), ("y", -5))
    )
    assert collect_tuples(shares_df, "pct_share") == [(None,), (None,)]


def test_null_labels_group_as_unknown_but_empty_strings_do_not(spark):
    facts_df = make_facts_df(spark, "channel", (None, 2), ("Unknown", 3), ("", 1))
    report_df = reports.revenue_by_segment_channel(
        facts_df, frame(spark, CUSTOMER_SCHEMA, [])
    )
    assert collect_tuples(report_df) == [("Unknown", "Unknown", 5), ("Unknown", "", 1)]


def test_monthly_revenue_sorts_by_month_without_filling_gaps(spark):
    daily_revenue = [(date(2024, 3, 1), 1), (None, 2), (date(2023, 12, 31), 3)]
    report_df = reports.monthly_revenue(
        make_facts_df(spark, "order_date_key", *daily_revenue)
    )
    assert collect_tuples(report_df) == [(None, 2), ("2023-12", 3), ("2024-03", 1)]


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (queries.top_products, "revenue"),
        (queries.revenue_by_segment_channel, "revenue"),
        (queries.customer_rank, "total_revenue"),
        (queries.customer_leaderboard, "total_revenue"),
    ],
)
def test_rows_are_sorted_by_revenue_descending(
    cluster_like, awkward_dir, query, measure
):
    amounts = collect_tuples(query(cluster_like, awkward_dir), measure)
    assert amounts == sorted(amounts, reverse=True)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    queries.monthly_revenue(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(status,Delivered)" in plan
    assert "product_id" not in plan and "customer_id" not in plan


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [None, "", " a ", "a,b", '"', '""', "\\", 'a\\"b']
    texts += ["a\nb", "a\r\nb", "\r", "é漢", "#", "id"]
    df = frame(spark, "id STRING, name STRING", [(text, text) for text in texts])
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), df)


@pytest.mark.parametrize("name", ["total_revenue", "total_revenue_usd", "totalRevenue"])
def test_customer_rank_accepts_legacy_column_names_in_any_order(spark, tmp_path, name):
    (tmp_path / "old.csv").write_text(
        f"{name},extra,customer_id\r\n3269.8910000000005,x,007\r\n"
    )
    report_df = read_report(spark, str(tmp_path / "old.csv"), "customer_rank")
    assert collect_tuples(report_df) == [
        ("007", None, None, Decimal("3269.8910000000005"), None)
    ]


@pytest.mark.parametrize(
    ("report", "header", "row"),
    [
        ("monthly_revenue", "sales_month,total_revenue", ("2024-01", 5)),
        (
            "top_products",
            "product_id,product_name,revenue_usd,percent_share",
            ("P", "Pen", 5, 100),
        ),
        (
            "revenue_by_segment_channel",
            "customer_segment,channel,revenue_usd",
            ("Home", "Web", 5),
        ),
    ],
)
def test_other_reports_accept_legacy_column_names(spark, tmp_path, report, header, row):
    (tmp_path / "old.csv").write_text(f"{header}\n{','.join(map(str, row))}\n")
    assert collect_tuples(read_report(spark, str(tmp_path / "old.csv"), report)) == [
        row
    ]


def test_missing_required_column_error_lists_available_columns(spark, tmp_path):
    (tmp_path / "odd.csv").write_text("tier,channel,revenue\nA,Web,1\n")
    error_pattern = r"odd.csv.*'segment'.*'tier', 'channel', 'revenue'"
    with pytest.raises(ReportFormatError, match=error_pattern):
        read_report(spark, str(tmp_path / "odd.csv"), "revenue_by_segment_channel")


def test_cli_runs_named_query(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "monthly_revenue",
                "--tables",
                awkward_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), queries.monthly_revenue(spark, awkward_dir)
    )
