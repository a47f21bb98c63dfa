"""Test that streaming results match batch regardless of arrival order, batching and restarts."""

import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermart import Warehouse, star
from ordermart.cli import main
from ordermart.operators.customers import effective_versions
from ordermart.plans import ingest_sql, streams_sql
from ordermart.plans.output import cast_decimals_to_double
from ordermart.sources.tables import SourceTables
from ordermart.streaming import customers, exports, orders, quality
from ordermart.streaming.runner import MicroBatchConfig
from tests import awkward
from tests.support import (
    assert_same_rows,
    list_data_files,
    count_parquet_rows,
    run_sql,
    stopping,
    collect_tuples,
    write_export,
    write_table,
)

# Each entry is (job, result table, last table written, SQL for the expected result).
FEED_JOBS = [
    (
        orders.track_order_states,
        orders.ORDER_STATES,
        None,
        streams_sql.STREAM_ORDER_STATE,
    ),
    (
        orders.track_monthly_revenue,
        orders.LIVE_MONTHLY_REVENUE,
        orders.ORDER_REVENUE,
        streams_sql.STREAM_MONTHLY_REVENUE,
    ),
    (
        orders.count_status_windows,
        orders.STATUS_WINDOWS,
        None,
        streams_sql.STREAM_STATUS_WINDOWS,
    ),
    (
        quality.monitor_quality,
        quality.FEED_QUALITY,
        None,
        streams_sql.STREAM_QUALITY_MONITOR,
    ),
    (
        customers.track_segment_history,
        customers.SEGMENT_HISTORY,
        None,
        streams_sql.STREAM_CUSTOMER_HISTORY,
    ),
    (
        customers.check_segments,
        customers.SEGMENT_CHECKS,
        None,
        streams_sql.STREAM_SEGMENT_LOOKUP,
    ),
]


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = Path(warehouse.location).glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "result", "written_last", "sql"),
    FEED_JOBS,
    ids=[job[1].name for job in FEED_JOBS],
)
def test_feed_jobs_match_batch_results(
    warehouse, awkward_dir, tmp_path, monkeypatch, job, result, written_last, sql
):
    if job is customers.check_segments:
        headers_df = SourceTables(warehouse.spark, awkward_dir).headers
        job = partial(job, versions=effective_versions(headers_df))
    rows = awkward.tables(seed=1)["order_feed"]
    feed_dir = tmp_path / "feed"

    def process_available_files():
        job(warehouse, str(feed_dir), MicroBatchConfig(max_files=1)).awaitTermination()

    write_table(feed_dir / "first.parquet", "order_feed", rows[:70])
    process_available_files()
    write_table(feed_dir / "second.parquet", "order_feed", rows[60:])
    if written_last:
        injected_failure = stopping(
            monkeypatch,
            Warehouse,
            "replace",
            lambda _, table, *args: table is written_last,
        )
        with injected_failure, pytest.raises(StreamingQueryException):
            process_available_files()
    process_available_files()
    delete_last_commit(warehouse)
    process_available_files()

    expected = run_sql(awkward_dir, sql)
    assert_same_rows(
        cast_decimals_to_double(warehouse.read(result), *expected.column_names),
        expected,
    )
    if result is quality.FEED_QUALITY:
        logged_issues = collect_tuples(
            warehouse.read(quality.FEED_ISSUES), "feed_id", "line_pos", "rule"
        )
        assert len(logged_issues) == len(set(logged_issues)) > 0


@pytest.mark.parametrize(
    "job",
    [
        orders.track_order_states,
        orders.track_monthly_revenue,
        customers.track_segment_history,
    ],
)
def test_micro_batch_write_amplification_is_bounded(
    warehouse, data_root, tmp_path, job
):
    feed_rows = pq.read_table(data_root / "sf0.01/order_feed.parquet").to_pylist()
    last_batch_date = max(row["batch_date"] for row in feed_rows)
    feed_dir = tmp_path / "feed"
    for is_last in (False, True):
        batch_rows = [
            row
            for row in feed_rows
            if (row["batch_date"] == last_batch_date) == is_last
        ]
        write_table(feed_dir / f"{is_last}.parquet", "order_feed", batch_rows)
        files_before = list_data_files(warehouse.location)
        job(warehouse, str(feed_dir)).awaitTermination()
    report_files = list_data_files(warehouse.path(orders.LIVE_MONTHLY_REVENUE))
    assert (
        0
        < count_parquet_rows(
            list_data_files(warehouse.location) - files_before - report_files
        )
        <= 6 * len(batch_rows)
    )


def test_out_of_order_exports_match_batch_results(warehouse, awkward_dir, tmp_path):
    documents = awkward.tables(seed=1)["order_exports"]
    landing_dir = tmp_path / "landing"
    command = [
        "watch-exports",
        "--exports",
        str(landing_dir),
        "--warehouse",
        warehouse.location,
    ]
    for batch in (documents[25:], documents[:25]):
        for document in batch:
            write_export(landing_dir, document["file_name"], document["body"] or "")
        assert main(command) == 0
    delete_last_commit(warehouse)
    assert main(command) == 0

    facts_df = cast_decimals_to_double(warehouse.read(star.FACT_SALES)).drop(
        "fact_sales_id"
    )
    expected_facts = run_sql(awkward_dir, ingest_sql.ARCHIVE_LOAD)
    assert_same_rows(facts_df, expected_facts.drop_columns("fact_sales_id"))
    issues_df = warehouse.read(exports.STREAM_DQ_ISSUES).drop("batch_id")
    assert_same_rows(issues_df, run_sql(awkward_dir, ingest_sql.DQ_LOG))
    validation_results = collect_tuples(
        run_sql(awkward_dir, ingest_sql.EXPORT_VALIDATION), "export_id", "verdict"
    )
    rejected = collect_tuples(
        warehouse.read(exports.STREAM_REJECTED_EXPORTS), "export_id", "verdict"
    )
    assert sorted(rejected) == sorted(
        row for row in validation_results if row[1] != "accepted"
    )


def test_running_query_processes_new_files(warehouse, tmp_path):
    rows = awkward.tables(seed=1)["order_feed"]
    write_table(tmp_path / "feed/first.parquet", "order_feed", rows[:5])
    query = quality.monitor_quality(
        warehouse, str(tmp_path / "feed"), MicroBatchConfig("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path / "second.parquet", "order_feed", rows[5:])
        (tmp_path / "second.parquet").rename(tmp_path / "feed/second.parquet")
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sum(
            n
            for (n,) in collect_tuples(
                warehouse.read(quality.FEED_QUALITY), "copy_count"
            )
        )
        == 90
    )
