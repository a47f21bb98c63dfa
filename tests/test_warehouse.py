from datetime import date

import pytest

from ordermart import Warehouse
from ordermart.sources.files import HadoopFileSystem
from ordermart.sources.warehouse import Table, IncompleteOverwriteError
from tests.support import (
    SimulatedJobFailure,
    list_data_files,
    frame,
    sort_rows,
    count_parquet_rows,
    stopping,
    collect_tuples,
)

SALES = Table("sales", "id STRING, day DATE, amount BIGINT", month_of="day")
UNPARTITIONED = Table("flat", SALES.columns)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
ROWS = [("a", JANUARY, 1), ("b", FEBRUARY, 2), ("b", FEBRUARY, 3), ("c", None, 4)]

both_layouts = pytest.mark.parametrize(
    "table", [SALES, UNPARTITIONED], ids=lambda table: table.name
)


def make_sales_df(warehouse, rows):
    return frame(warehouse.spark, SALES.columns, rows)


def replace(warehouse, table, rows, *ids):
    keys_df = frame(warehouse.spark, "id STRING", [(key,) for key in ids])
    warehouse.replace(table, make_sales_df(warehouse, rows), keys_df)


def read_sorted_rows(warehouse, table):
    return sort_rows(collect_tuples(warehouse.read(table)))


@both_layouts
def test_missing_and_empty_tables_have_declared_schema(warehouse, table):
    expected_dtypes = make_sales_df(warehouse, []).dtypes
    assert (
        not warehouse.exists(table) and warehouse.read(table).dtypes == expected_dtypes
    )
    warehouse.overwrite(table, make_sales_df(warehouse, []))
    assert warehouse.exists(table) and warehouse.read(table).dtypes == expected_dtypes


@both_layouts
def test_replace_removes_all_rows_for_matching_keys(warehouse, table):
    warehouse.create(table)
    replace(warehouse, table, ROWS, "a", "b", "c")
    replace(warehouse, table, [("b", MARCH, 9), ("d", JANUARY, 5)], "b", "c", "d")
    assert read_sorted_rows(warehouse, table) == [
        ("a", JANUARY, 1),
        ("b", MARCH, 9),
        ("d", JANUARY, 5),
    ]
    replace(warehouse, table, [], "a", "b", "d")
    assert read_sorted_rows(warehouse, table) == []


def test_merge_preserves_existing_files_and_writes_only_changed_rows_and_keys(
    warehouse,
):
    warehouse.overwrite(SALES, make_sales_df(warehouse, ROWS))
    files_before = list_data_files(warehouse.location)
    replace(warehouse, SALES, [("b", MARCH, 9)], "b")
    files_after = list_data_files(warehouse.location)
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) == 2
    )
    assert read_sorted_rows(warehouse, SALES) == [ROWS[0], ("b", MARCH, 9), ROWS[3]]
    assert collect_tuples(warehouse.read(SALES, [202402, 202403])) == [("b", MARCH, 9)]


@both_layouts
def test_compaction_preserves_rows_and_writes_plain_parquet(warehouse, table):
    warehouse.overwrite(table, make_sales_df(warehouse, ROWS))
    replace(warehouse, table, [("b", MARCH, 9), ("b", MARCH, 8)], "a", "b")
    updates_df = make_sales_df(warehouse, [("b", JANUARY, 8)])
    warehouse.replace(table, updates_df, updates_df.select("id", "amount"))
    warehouse.append_new(table, make_sales_df(warehouse, ROWS[:1]), ["id"])
    expected = [ROWS[0], ("b", JANUARY, 8), ("b", MARCH, 9), ROWS[3]]
    assert read_sorted_rows(warehouse, table) == expected
    assert warehouse.compact(table) and not warehouse.compact(table)
    parquet_df = warehouse.spark.read.parquet(warehouse.path(table))
    assert sort_rows(collect_tuples(parquet_df, "id", "day", "amount")) == expected


def test_revision_limit_triggers_auto_compaction(warehouse, monkeypatch):
    monkeypatch.setattr("ordermart.sources.warehouse.MAX_REVISIONS", 2)
    for amount in range(4):
        replace(warehouse, UNPARTITIONED, [("a", JANUARY, amount)], "a")
    assert read_sorted_rows(warehouse, UNPARTITIONED) == [
        ("a", JANUARY, 3)
    ] and not warehouse.compact(UNPARTITIONED)


def test_failed_merge_has_no_effect(warehouse, monkeypatch):
    warehouse.overwrite(SALES, make_sales_df(warehouse, ROWS))
    with stopping(monkeypatch, HadoopFileSystem, "touch"), pytest.raises(
        SimulatedJobFailure
    ):
        replace(warehouse, SALES, [("b", MARCH, 9)], "b")
    replace(warehouse, SALES, [], "c")
    assert read_sorted_rows(warehouse, SALES) == ROWS[:3]


@both_layouts
def test_interrupted_overwrite_recovers_without_data_loss(
    warehouse, table, monkeypatch
):
    warehouse.overwrite(
        table, make_sales_df(warehouse, [("a", JANUARY, 1), ("b", JANUARY, 2)])
    )
    replace(warehouse, table, [("b", MARCH, 9)], "b")
    with stopping(monkeypatch, Warehouse, "_publish"), pytest.raises(
        SimulatedJobFailure
    ):
        warehouse.compact(table)
    # Simulate the worst case: the old files are deleted but the new ones are not yet published.
    for path in list_data_files(warehouse.path(table)):
        path.unlink()
    with pytest.raises(IncompleteOverwriteError):
        Warehouse(warehouse.spark, warehouse.location, recover=False).read(table)
    reopened = Warehouse(warehouse.spark, warehouse.location)
    assert read_sorted_rows(reopened, table) == [("a", JANUARY, 1), ("b", MARCH, 9)]
    replace(reopened, table, [], "b")
    assert read_sorted_rows(reopened, table) == [("a", JANUARY, 1)]


@both_layouts
def test_append_skips_existing_keys_and_preserves_existing_files(warehouse, table):
    warehouse.append_new(table, make_sales_df(warehouse, ROWS[:1]), ["id"])
    files_before = list_data_files(warehouse.location)
    for _ in range(2):
        warehouse.append_new(
            table, make_sales_df(warehouse, [("a", JANUARY, 7), ROWS[3]]), ["id"]
        )
    assert read_sorted_rows(warehouse, table) == [ROWS[0], ROWS[3]]
    assert files_before < list_data_files(warehouse.location)


def test_append_does_not_commit_orphaned_files_from_failed_append(warehouse):
    warehouse.create(UNPARTITIONED)
    orphaned_task_dir = (
        f"{warehouse.path(UNPARTITIONED)}/_temporary/0/task_202401010000_0001_m_000000"
    )
    make_sales_df(warehouse, ROWS[:1]).write.parquet(orphaned_task_dir)
    warehouse.append_new(UNPARTITIONED, make_sales_df(warehouse, ROWS[:1]), ["id"])
    assert read_sorted_rows(warehouse, UNPARTITIONED) == ROWS[:1]


def test_schema_migration_adds_only_missing_columns_and_is_idempotent(warehouse):
    legacy_df = frame(
        warehouse.spark, "id STRING, day DATE, note STRING", [("a", JANUARY, "kept")]
    )
    legacy_df.write.parquet(warehouse.path(SALES))
    assert warehouse.add_columns(SALES) == ["amount"]
    files = list_data_files(warehouse.location)
    assert warehouse.add_columns(SALES) == []
    assert list_data_files(warehouse.location) == files
    assert read_sorted_rows(warehouse, SALES) == [("a", JANUARY, None, "kept")]


def test_new_column_is_null_in_unmodified_partitions(warehouse):
    warehouse.overwrite(SALES, make_sales_df(warehouse, ROWS[:1]))
    with_note_df = frame(
        warehouse.spark, f"{SALES.columns}, note STRING", [("b", MARCH, 2, "new")]
    )
    warehouse.replace(SALES, with_note_df, with_note_df.select("id"))
    assert read_sorted_rows(warehouse, SALES) == [
        ("a", JANUARY, 1, None),
        ("b", MARCH, 2, "new"),
    ]


def test_replayed_batch_overwrites_only_its_own_rows(warehouse):
    for batch_id, rows in [(0, ROWS[:1]), (1, ROWS[1:]), (1, ROWS[3:])]:
        warehouse.overwrite_batch(
            UNPARTITIONED, make_sales_df(warehouse, rows), batch_id
        )
    assert read_sorted_rows(warehouse, UNPARTITIONED) == [(*ROWS[0], 0), (*ROWS[3], 1)]
