"""Test helpers for building small tables, running SQL on them, and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.operators.skew import HOT_KEY_ROWS
from ordermart.schemas import SOURCE_SCHEMAS

# Force small tables through the large-table code paths, with a session time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    HOT_KEY_ROWS: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def at(iso_timestamp):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(ddl, rows):
    """Build an Arrow table from a DDL schema and dict or tuple rows. Missing keys become null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SOURCE_SCHEMAS[table_name], rows), path)


def write_tables(data_dir, **rows):
    """Write all source tables, empty unless rows are given, and return the directory path."""
    for table_name in SOURCE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def write_export(export_dir, filename, content):
    """Write an export file from text or from JSON values, and return its path."""
    export_dir.mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str) else json.dumps(content)
    (export_dir / filename).write_text(text, encoding="utf-8")
    return str(export_dir / filename)


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in SOURCE_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(statement).to_arrow_table()


def collect_tuples(rows, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(*(table[n].to_pylist() for n in columns or table.column_names), strict=True)
    )


def sort_rows(rows):
    """Sort tuples that may contain nulls. Compare floats last so rounding cannot reorder rows."""

    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [str(value) for value in floats_last]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (sort_rows(collect_tuples(table)) for table in tables)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-11, abs_tol=1e-9)
    return value == other


def list_data_files(data_dir):
    return set(Path(data_dir).rglob("*.parquet"))


def count_parquet_rows(files):
    return sum(pq.read_metadata(path).num_rows for path in files)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(monkeypatch, target, name, when=lambda *args, **kwargs: True):
    """Temporarily patch `target.name` to raise SimulatedJobFailure on calls matching `when`."""
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedJobFailure(name)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target, name, inject_failure)
        yield
