"""Test invariants of the export load and related jobs, regardless of how the input is batched.

The truncated and corrupt files are synthetic.
"""

import json
import os
from decimal import Decimal
from pathlib import Path

import pytest

from ordermart import star
from ordermart.cli import main
from ordermart.jobs.load import load_exports
from ordermart.operators.reports import stack_reports
from ordermart.plans.ingest_sql import ARCHIVE_LOAD
from ordermart.plans.output import cast_decimals_to_double
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_export,
)


def order(order_id, order_date, *product_ids, **fields):
    lines = [{"product_id": product_id, "unit_price": 10} for product_id in product_ids]
    return {"order_id": order_id, "order_date": order_date, "lines": lines, **fields}


def facts(warehouse, *columns):
    return sorted(collect_tuples(warehouse.read(star.FACT_SALES), *columns))


def test_out_of_order_batches_match_single_load(warehouse, awkward_dir, tmp_path):
    for document in awkward.tables(seed=1)["order_exports"]:
        batch_dir = tmp_path / ("odd" if document["export_id"] % 2 else "even")
        write_export(batch_dir, document["file_name"], document["body"] or "")
    for batch in ("odd", "even", "odd"):
        load_exports(warehouse, str(tmp_path / batch))
    stored_df = cast_decimals_to_double(warehouse.read(star.FACT_SALES)).drop(
        "fact_sales_id"
    )
    assert_same_rows(
        stored_df, run_sql(awkward_dir, ARCHIVE_LOAD).drop_columns("fact_sales_id")
    )
    assert len(set(facts(warehouse, "fact_sales_id"))) == stored_df.count()


def test_reload_replaces_resent_order_facts_and_resets_logs(warehouse, tmp_path):
    initial_orders = [
        order("A", "2024-01-01", "x", "y"),
        order("B", "2024-02-01", "x"),
        order("C", None, "z"),
    ]
    write_export(
        tmp_path / "first",
        "1.json",
        [*initial_orders, {"lines": [{"product_id": "unpriced"}]}],
    )
    write_export(tmp_path / "first", "2.json", '[{"order_id": "cut off')
    load_exports(warehouse, str(tmp_path / "first"))
    rejected = collect_tuples(warehouse.read(star.REJECTED_EXPORTS))
    assert rejected == [
        (2, f"{tmp_path}/first/2.json", "unreadable", 0, '[{"order_id": "cut off')
    ]
    assert collect_tuples(warehouse.read(star.DQ_ISSUES), "product_id") == [
        ("unpriced",)
    ]

    resent_orders = [
        order("A", "2024-03-01", "v"),
        order("A", "2024-04-01", "w"),
        order("B", "2024-02-01"),
    ]
    load_exports(warehouse, write_export(tmp_path, "3.json", resent_orders))
    assert facts(warehouse, "order_id", "product_id") == [("A", "w"), ("C", "z")]
    assert sorted(collect_tuples(warehouse.read(star.ORDERS), "order_id")) == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert sorted(collect_tuples(warehouse.read(star.ORDERS_STAGING), "order_id")) == [
        ("A",),
        ("B",),
    ]
    assert warehouse.read(star.DQ_ISSUES).isEmpty()


def test_updates_from_numbered_and_unnumbered_files_are_not_silently_dropped(
    warehouse, tmp_path
):
    def load_batch(batch_name, file_mtimes):
        for name, mtime in file_mtimes.items():
            path = write_export(
                tmp_path / batch_name, name, [order("A", "2024-01-01", name)]
            )
            os.utime(path, (mtime, mtime))
        load_exports(warehouse, str(tmp_path / batch_name))
        return (
            facts(warehouse, "product_id"),
            warehouse.read(star.STALE_EXPORT_COPIES).count(),
        )

    assert load_batch("a", {"-1_a.json": 300, "5_a.json": 200, "a.json": 100}) == (
        [("5_a.json",)],
        0,
    )
    assert load_batch("b", {"orders.json": 400}) == ([("orders.json",)], 0)
    assert load_batch("c", {"1043_orders.json": 500}) == ([("1043_orders.json",)], 0)
    assert load_batch("d", {"1042_orders.json": 600}) == ([("1043_orders.json",)], 1)


@pytest.fixture(scope="module")
def huge_exports(tmp_path_factory):
    """Write array and envelope exports, each too large for Spark to parse as one JSON value."""
    export_dir = tmp_path_factory.mktemp("huge")
    padding = "padding " * 8_500
    for name, template in [("1.json", "%s"), ("2.json", '{"orders": %s}')]:
        orders = [
            order(f"{name}-{n}", "2024-01-01", "x", note=padding) for n in range(2_000)
        ]
        assert (
            os.path.getsize(
                write_export(export_dir, name, template % json.dumps(orders))
            )
            > 128 << 20
        )
    return str(export_dir)


@pytest.mark.parametrize("command", ["load", "watch-exports"])
def test_loads_exports_exceeding_json_size_limit(warehouse, huge_exports, command):
    assert (
        main([command, "--exports", huge_exports, "--warehouse", warehouse.location])
        == 0
    )
    assert facts(warehouse, "line_revenue_usd") == [(10,)] * 4_000


def test_large_and_tiny_amounts_are_stored(warehouse, tmp_path):
    lines = [
        {"unit_price": 12 * 10**9, "quantity": 10**8},
        {"unit_price": 500, "quantity": 4e-7},
    ]
    load_exports(
        warehouse, write_export(tmp_path, "1.json", [{"id": "A", "lines": lines}])
    )
    stored = facts(warehouse, "quantity", "line_revenue_usd")
    assert stored == [(4e-7, Decimal("0.0002")), (10**8, 12 * 10**17)]


def test_geography_tracking_persists_once_enabled(warehouse, tmp_path):
    def load_order_with_city(month, city):
        customer = {
            "customer_id": "C",
            "full_name": "Cy",
            "segment": "Home",
            "city": city,
        }
        customer |= {"region": "", "country": "N"}
        new_order = order(city, f"2024-0{month}-01", "x", customer=customer)
        load_exports(warehouse, write_export(tmp_path, f"{month}.json", [new_order]))

    load_order_with_city(1, "Oldtown")
    assert main(["model", "--geography", "--warehouse", warehouse.location]) == 0
    load_order_with_city(2, "Newtown")
    assert main(["update-model", "--warehouse", warehouse.location]) == 0
    dim_customer_df = warehouse.read(star.DIM_CUSTOMER)
    joined_df = warehouse.read(star.FACT_SALES_ENRICHED).join(
        dim_customer_df, "customer_key"
    )
    actual = sorted(collect_tuples(joined_df.select("order_id", "city", "is_current")))
    assert actual == [("Newtown", "Newtown", 1), ("Oldtown", "Oldtown", 0)]


def test_cli_accepts_additional_exchange_rates(warehouse, tmp_path):
    orders = [order(code, "2024-01-01", "x", currency=code) for code in ("EUR", "gbp")]
    command = [
        "load",
        "--exports",
        write_export(tmp_path, "1.json", orders),
        "--rate",
        "GBP=1.25",
    ]
    assert main([*command, "--warehouse", warehouse.location]) == 0
    revenue = facts(warehouse, "currency", "line_revenue_usd")
    assert revenue == [("EUR", Decimal("10.8")), ("GBP", Decimal("12.5"))]


def test_deduplicates_lines_when_flag_is_set(warehouse, tmp_path):
    orders = [order("A", "2024-01-01", "x", "y", "x"), order("B", "2024-01-01", "x")]
    command = ["load", "--exports", write_export(tmp_path, "1.json", orders)]
    assert (
        main([*command, "--warehouse", warehouse.location, "--drop-duplicate-lines"])
        == 0
    )
    assert facts(warehouse, "order_id", "line_pos") == [("A", 0), ("A", 1), ("B", 0)]
    logged = collect_tuples(warehouse.read(star.DQ_DUPLICATE_LINES), "detail")
    assert logged == [("Duplicate line for product x in order A",)]


@pytest.mark.parametrize(
    "command",
    [
        "load --warehouse {0}/mart --exports {0}/typo",
        "report --warehouse {0}/typo --reports {0}/reports",
        "dashboard --reports {0}/typo",
        "sync --warehouse {0}/mart --feed {0}/typo --reports {0}/reports",
        "watch-feed quality --warehouse {0}/mart --feed {0}/typo",
        "query dim_date --tables {0}/typo",
    ],
)
def test_nonexistent_path_fails_without_writing_output(
    spark, tmp_path, capsys, command
):
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert f"{tmp_path}/typo" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
