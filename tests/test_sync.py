"""Tests for incremental loads: checkpoints, customer history and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest
from ordermart.jobs.load import load_exports
from ordermart.operators import feed, merge, products
from ordermart.plans import incremental
from ordermart.schemas import SOURCE_SCHEMAS
from ordermart.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    at,
    frame,
    collect_tuples,
)

START = at("2025-01-01")


def copy(feed_id, order_id, updated_at, order_date, customer_id, segment, unit_price):
    return {
        "feed_id": feed_id,
        "batch_date": date(2025, 1, 4),
        "order_id": order_id,
        "updated_at": at(updated_at),
        "order_date": at(order_date),
        "status": "Delivered",
        "customer": {
            "customer_id": customer_id,
            "full_name": customer_id,
            "segment": segment,
        },
        "line_items": [
            {"product_id": f"P{unit_price}", "unit_price": Decimal(unit_price)}
        ],
    }


def copies(warehouse):
    rows = [
        copy(1, "A", "2025-01-02", "2024-03-01", "bo", "Trade", 20),
        copy(2, "A", "2025-01-01T12:00", "2024-01-01", "stale", "Home", 99),
        copy(3, "B", "2025-01-01", "2024-02-01", "behind", "Home", 99),
        copy(4, "N", "2025-01-03T00:00:00.000001", "2025-01-03", "cy", "Home", 5),
    ]
    return make_feed_batch(warehouse, *rows, rows[-1])


def make_feed_batch(warehouse, *rows):
    return feed.flatten(frame(warehouse.spark, SOURCE_SCHEMAS["order_feed"], rows))


def test_product_corrections_are_idempotent(spark, awkward_dir):
    source = SourceTables(spark, awkward_dir)
    corrections_df = feed.explode_lines(source.feed)
    first_run_df = products.apply_corrections(
        products.dim_product(source.lines), corrections_df
    )
    second_run_df = products.apply_corrections(
        first_run_df.drop("action"), corrections_df
    )
    assert set(collect_tuples(second_run_df, "action")) == {("kept",)}


def test_partial_upsert_applies_nulls_and_is_idempotent(spark):
    schema = "id INT, status STRING, channel STRING"
    target_df = frame(spark, schema, [(1, "Open", "Web"), (2, "Open", "Web")])
    source_df = frame(spark, schema, [(2, None, "Shop"), (3, "Open", "Shop")])
    first_run_df = merge.upsert(target_df, source_df, ["id"], update=["status"])
    assert collect_tuples(first_run_df.orderBy("id")) == [
        (1, "Open", "Web", "kept"),
        (2, None, "Web", "updated"),
        (3, "Open", "Shop", "inserted"),
    ]
    second_run_df = merge.upsert(
        first_run_df.drop("action"), source_df, ["id"], update=["status"]
    )
    assert_same_rows(second_run_df.drop("action"), first_run_df.drop("action"))
