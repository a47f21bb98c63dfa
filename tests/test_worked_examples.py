"""Test queries on four orders against manually calculated results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from ordermart import star
from ordermart.jobs.dashboard import refresh_dashboard
from ordermart.plans.catalog import named_queries
from ordermart.sources.csv_files import read_csv
from tests.support import at, sort_rows, settings, collect_tuples, write_tables

QUERIES = named_queries()

HEADER_FIELDS = (
    """order_id customer_id customer_segment customer_country customer_city order_date
    status currency shipping_cost sales_rep_id sales_rep_name channel""".split()
)
HEADERS = [
    (
        "A",
        "ann",
        "Home",
        "NO",
        "Oslo",
        "2024-01-10",
        "Delivered",
        "USD",
        5,
        "R1",
        "Rae",
        "Web",
    ),
    (
        "B",
        "ann",
        "Trade",
        "NO",
        "Oslo",
        "2024-02-09",
        "Delivered",
        "EUR",
        10,
        "R1",
        None,
        "App",
    ),
    (
        "C",
        "bo",
        "Home",
        "SE",
        "Lund",
        "2024-02-20",
        "Delivered",
        "USD",
        None,
        "R2",
        None,
        "Web",
    ),
    (
        "D",
        "bo",
        "Home",
        "SE",
        "Lund",
        "2024-03-01",
        "Returned",
        "GBP",
        None,
        "R2",
        None,
        "Web",
    ),
]
# Line amounts in USD are 20, 10, 54, 30, 0 and 12. Line 2 duplicates line 1's order and product.
LINES = [
    (1, "A", "pen", "Pen", "office", 2, 10, 0),
    (2, "A", "pen", "Pen", "Office", 1, 10, 0),
    (3, "B", "ink", "Ink", "Office", 1, 100, 50),
    (4, "C", "pen", "Pen", "Office", 1, 30, None),
    (5, "C", "ink", "Ink", "Art", 2, None, 0),
    (6, "D", "pen", "Pen", "Office", 1, 12, 0),
]
# The malformed exports are synthetic test data.
EXPORT_BODIES = [
    '[{"id": "a", "lines": [{"quantity": "2"}, {"quantity": "x"}]}]',
    '[{"id": null}]',
    "[{",
]

EXPECTED = {
    "segment_restatement": [(2024, 1, "Home", 60, 30), (2024, 1, "Trade", 54, 84)],
    "segment_migration": [(2024, "Home", "Trade", 1, 1, 30)],
    "segment_headcount_monthly": [
        (date(2024, 1, 31), "Home", 1),
        (date(2024, 2, 29), "Home", 1),
        (date(2024, 2, 29), "Trade", 1),
        (date(2024, 3, 31), "Home", 1),
        (date(2024, 3, 31), "Trade", 1),
    ],
    "dq_monthly_scorecard": [
        ("2024-01", 2, 1, 0, 0, 1, 0, 0),
        ("2024-02", 3, 0, 2, 1, 0, 0, 1),
        ("2024-03", 1, 0, 0, 0, 0, 1, 0),
    ],
    "category_top_products": [
        (2024, "Art", 1, "ink", "Ink", 54, 100),
        (2024, "Office", 1, "pen", "Pen", 60, 100),
    ],
    "revenue_growth": [
        ("ink", "2024-02", 54, None, None, 54),
        ("pen", "2024-01", 30, None, None, 30),
        ("pen", "2024-02", 30, 30, None, 60),
    ],
    "customer_cohorts": [
        ("2024-01", 0, 1, 30, 1),
        ("2024-01", 1, 1, 54, 1),
        ("2024-02", 0, 1, 30, 1),
    ],
    "product_pareto": [("ink", 54, 2, 100), ("pen", 60, 1, 100 * 60 / 114)],
    "category_discounts_returns": [
        ("Art", "App", 108, 54, 54, 0, 0, 0),
        ("Art", "Web", 0, 0, 0, 0, 0, 0),
        ("Office", "Web", 72, 0, 60, 12, 0, 0),
    ],
    "sales_rep_ranking": [
        (2024, 1, "R1", "Rae", 2, 1, 84, 1),
        (2024, 1, "R2", None, 1, 1, 30, 2),
    ],
    "geography_rollup": [
        ("city", "North", "NO", "Oslo", 2, 1, 84, 15.8),
        ("city", "North", "SE", "Lund", 1, 1, 30, 0),
        ("country", "North", "NO", None, 2, 1, 84, 15.8),
        ("country", "North", "SE", None, 1, 1, 30, 0),
        ("region", "North", None, None, 3, 2, 114, 15.8),
        ("total", None, None, None, 3, 2, 114, 15.8),
    ],
    "dq_price_outliers": [(4, "C", "pen", 30, 11)],
    "missing_price_review": [(5, "C", "ink", 3, 100, 200)],
    "order_status_history": [
        ("A", 1, "Open", at("2024-01-10"), at("2024-01-12")),
        ("A", 2, "Delivered", at("2024-01-12"), at("2025-01-05")),
        ("A", 3, "Returned", at("2025-01-05"), None),
    ],
    "order_change_capture": [
        (1, "A", "changed", ["channel", "status"], 1, 1),
        (2, "A", "changed", ["status"], 0, 0),
        (3, "A", "unchanged", [], 0, 0),
    ],
    "export_field_census": [
        ("line", "quantity", "string", 2, 1),
        ("order", "id", "null", 1, 1),
        ("order", "id", "string", 1, 1),
        ("order", "lines", "array", 1, 1),
    ],
}


def header(values):
    row = dict(zip(HEADER_FIELDS, values, strict=True))
    return row | {
        "customer_full_name": row["customer_id"],
        "customer_region": "North",
        "order_date": at(row["order_date"]),
        "updated_at": at("2024-01-12") if row["order_id"] == "A" else None,
    }


def make_resent_order(feed_id, status, updated_at):
    """Build a feed record for order A with a new channel, line 1 duplicated and line 2 removed."""
    location = {"region": "North", "country": "NO", "city": "Oslo"}
    return header(HEADERS[0]) | {
        "feed_id": feed_id,
        "status": status,
        "channel": "Shop",
        "updated_at": at(updated_at),
        "customer": {
            "customer_id": "ann",
            "full_name": "ann",
            "segment": "Home",
            **location,
        },
        "line_items": [
            {"product_id": "pen", "quantity": 2, "unit_price": 10, "discount_pct": 0}
        ]
        * 2,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    order_updates = [
        (1, "Returned", "2025-01-05"),
        (2, "Open", "2024-01-10"),
        (3, "Open", "2024-01-11"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        order_headers=list(map(header, HEADERS)),
        order_lines=LINES,
        order_feed=[make_resent_order(*update) for update in order_updates],
        order_exports=[
            (n, f"{n}.json", at("2025-01-01"), body)
            for n, body in enumerate(EXPORT_BODIES)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    actual_rows = sort_rows(collect_tuples(QUERIES[name](spark, folder)))
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in actual_rows
    ]
    assert approx_rows == EXPECTED[name]


def test_hashed_keys_and_line_values(spark, folder):
    columns = ("line_id", "fact_sales_id", "total_order_line_value_usd")
    _, keys, values = zip(
        *sorted(collect_tuples(QUERIES["fact_hash_key_model"](spark, folder), *columns))
    )
    assert keys[0] == keys[1] == hashlib.md5(b"A-pen-ann-2024-01-10").hexdigest()
    assert values == (25, 15, 64.8, 30, 0, 12)


def test_duplicate_lines_and_rejected_exports_are_quarantined(warehouse, folder):
    for name in ("dedupe_lines", "export_validation"):
        QUERIES[name](warehouse.spark, folder, warehouse.location)
    assert collect_tuples(warehouse.read(star.DQ_DUPLICATE_LINES)) == [
        ("duplicate_line", 2, "A", "pen", "Duplicate line for product pen in order A")
    ]
    rejected = collect_tuples(warehouse.read(star.REJECTED_EXPORTS), "verdict", "body")
    assert sorted(rejected) == [
        ("bad_amount", EXPORT_BODIES[0]),
        ("unreadable", EXPORT_BODIES[2]),
    ]


def test_dashboard_supports_more_channels_than_pivot_max_values(
    spark, folder, tmp_path
):
    QUERIES["report_export"](spark, folder, str(tmp_path))
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        headline = collect_tuples(refresh_dashboard(spark, str(tmp_path)))
    assert headline == [(Decimal(114), "$114", "Pen", "Trade", "ann")]
    grid_df = read_csv(spark, f"{tmp_path}/dashboard/segment_channel_grid.csv")
    assert sorted(collect_tuples(grid_df, "segment", "channel", "revenue")) == [
        ("Home", "App", "0"),
        ("Home", "Web", "30"),
        ("Trade", "App", "54"),
        ("Trade", "Web", "30"),
    ]
