"""Merge jobs update stored state, so they must handle feeds that are replayed or sent in batches."""

from datetime import date

import pytest

from ordermart import star
from ordermart.cli import main
from ordermart.jobs import fact_history
from ordermart.plans import incremental, incremental_sql
from ordermart.plans.output import cast_decimals_to_double
from tests import awkward
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables

RUN_METADATA_COLUMNS = ["action", "reloaded"]


@pytest.fixture(scope="module")
def slices(spark, tmp_path_factory):
    """Write two copies of the edge-case tables, with the first and second half of the feed."""
    tables = awkward.tables(seed=1)
    batches = [
        [c for c in tables["order_feed"] if (c["feed_id"] >= 45) == is_second]
        for is_second in (0, 1)
    ]
    return [
        write_tables(tmp_path_factory.mktemp("slice"), **tables | {"order_feed": batch})
        for batch in batches
    ]


def drop_run_metadata(table):
    return table.drop_columns(
        [name for name in RUN_METADATA_COLUMNS if name in table.column_names]
    )


@pytest.mark.parametrize(
    ("name", "table", "command"),
    [
        ("orders_upsert", star.ORDERS, "upsert-orders"),
        ("fact_reload", star.FACT_SALES, "reload-facts"),
        ("product_scd1_merge", star.DIM_PRODUCT, "merge --only products"),
    ],
)
def test_batched_and_replayed_feed_matches_single_merge(
    warehouse, awkward_dir, slices, name, table, command
):
    query = getattr(incremental, name)
    warehouse_args = ["--warehouse", warehouse.location]
    query(warehouse.spark, slices[0], warehouse.location)
    assert (
        main(
            [
                *command.split(),
                "--feed",
                f"{slices[1]}/order_feed.parquet",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["compact", *warehouse_args]) == 0
    merged_df = query(warehouse.spark, slices[1], warehouse.location)
    expected = run_sql(awkward_dir, getattr(incremental_sql, name.upper()))
    assert_same_rows(merged_df.drop(*RUN_METADATA_COLUMNS), drop_run_metadata(expected))
    assert not set(RUN_METADATA_COLUMNS) & set(warehouse.read(table).columns)


@pytest.mark.parametrize("name", ["fact_partial_upsert", "customer_scd2_merge"])
def test_merge_is_idempotent(warehouse, awkward_dir, name):
    query = getattr(incremental, name)
    results = [
        query(warehouse.spark, awkward_dir, warehouse.location) for _ in range(2)
    ]
    assert_same_rows(*(df.drop(*RUN_METADATA_COLUMNS) for df in results))
    keys = collect_tuples(warehouse.read(star.FACT_SALES), "fact_sales_id")
    assert len(set(keys)) == len(keys) and (None,) not in keys


def test_late_history_repair_is_idempotent(warehouse, awkward_dir):
    args = (warehouse.spark, awkward_dir, warehouse.location)
    assert not incremental.late_history_repair(*args).isEmpty()
    assert incremental.late_history_repair(*args).isEmpty()


def test_fact_history_handles_out_of_order_batches(warehouse, awkward_dir, slices):
    for batch_dir in (slices[1], slices[0], slices[1]):
        history_df = incremental.fact_audit_history(
            warehouse.spark, batch_dir, warehouse.location
        )
    assert_same_rows(
        history_df, run_sql(awkward_dir, incremental_sql.FACT_AUDIT_HISTORY)
    )
    columns = ["order_id", "line_pos", "status", "line_revenue_usd"]
    latest_df = cast_decimals_to_double(
        fact_history.facts_after(warehouse, date(2030, 1, 1)), *columns
    )
    assert_same_rows(
        latest_df, run_sql(awkward_dir, incremental_sql.FACT_RELOAD).select(columns)
    )
    initial_df = fact_history.facts_after(warehouse, date(2000, 1, 1))
    assert set(collect_tuples(initial_df, "version_no", "loaded_on")) == {(1, None)}
