"""Warehouse storage: a directory of Parquet tables, with large tables partitioned by month.

Upserts are merge-on-read. Each one appends a revision containing the new rows and the keys they
replace, and reads exclude the replaced rows with an anti-join. Compaction merges the revisions
into the base files, after which any Parquet reader sees the current rows. Data derived from the
table it overwrites is staged first, so an interrupted job loses nothing: the next access to the
table completes the overwrite. Each table supports only one writer at a time.
"""

import secrets
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators import skew
from ordermart.operators.merge import replace_by_key
from ordermart.operators.ranking import greatest_key
from ordermart.session import configure, run_concurrently, new_scratch_path
from ordermart.sources.files import HadoopFileSystem

# Partition column: the month as a YYYYMM integer, or 0 for rows with a null date.
MONTH_COLUMN = "year_month"
UNDATED_PARTITION = 0
BATCH_ID_COLUMN = "batch_id"
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

REVISION = "_revision"
# Every read lists all revisions, so a table is compacted automatically at this threshold.
MAX_REVISIONS = 200


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Input columns outside the declared schema are also stored."""

    name: str
    columns: str
    month_of: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.columns)

    def month(self) -> Column:
        """Return the expression for a row's month partition."""
        date_expr = self.month_of
        if self.schema[date_expr].dataType.typeName() == "timestamp":
            date_expr = f"date_from_unix_date(floor(unix_seconds({date_expr}) / 86400))"
        return F.expr(
            f"coalesce(year({date_expr}) * 100 + month({date_expr}), {UNDATED_PARTITION})"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder the columns of `df` to match the schema, keeping extra columns last."""
        declared_types = self._types
        input_columns = df.columns
        cast_exprs = [
            f"CAST({n} AS {dtype}) AS {n}"
            for n, dtype in declared_types.items()
            if n in input_columns
        ]
        return df.selectExpr(
            *cast_exprs, *(f"`{n}`" for n in input_columns if n not in declared_types)
        )

    def with_missing_columns(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the current schema, adding any missing columns as nulls."""
        null_exprs = [
            f"NULL AS {name}" for name in self._types if name not in df.columns
        ]
        return self.conform(df.selectExpr("*", *null_exprs))

    def declared_part(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, filling missing ones with nulls."""
        return self.with_missing_columns(df).select(*self.schema.names)

    @property
    def _types(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in self.schema}


class _Revision(NamedTuple):
    number: int
    key: tuple[str, ...]
    folder: str


class IncompleteOverwriteError(RuntimeError):
    """Raised when a table overwrite is still in progress or was interrupted."""


class Warehouse:
    """Reads and writes the tables under `location`, which defaults to a scratch directory.

    Read-only callers should pass `recover=False`. They cannot know whether an incomplete
    overwrite is still running, so they get `IncompleteOverwriteError` instead of recovering it.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, recover: bool = True
    ):
        self.spark = configure(spark)
        self.location = str(location or new_scratch_path(spark)).rstrip("/")
        self._recover = recover
        self._files = HadoopFileSystem(spark)
        self._key_counts: dict[str, int] = {}

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        self._finish_interrupted(table)
        return self._files.exists(f"{self.path(table)}/[!_.]*")

    def read(self, table: Table, months: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given months. A missing table reads as empty."""
        df = self._scan(table)
        if months is not None and MONTH_COLUMN in df.columns:
            df = df.where(_month_partition_filter(months))
        return df.drop(MONTH_COLUMN)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching `keys_df`. A Bloom filter drops most others before any shuffle."""
        df = self._scan(table, keys_df).drop(MONTH_COLUMN)
        return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)

    def greatest_key(self, table: Table, key_column: str) -> int:
        """Return the maximum surrogate key, used to offset new keys, or 0 for an empty table."""
        df = self.read(table)
        if revisions := self._revisions(table):
            # All rows in the latest revision are current, so its maximum key is a lower bound.
            latest_revision_df = self.spark.read.schema(df.schema).parquet(
                f"{revisions[-1].folder}/rows"
            )
            if lower_bound := greatest_key(latest_revision_df, key_column):
                df = df.where(F.col(key_column) >= lower_bound)
        return greatest_key(df, key_column)

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temp view of the same name, including its partition column."""
        for table in tables:
            self._scan(table).createOrReplaceTempView(table.name)

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table):
            self._store_empty(table, self._empty(table))

    def clear(self, table: Table) -> None:
        """Truncate the table and reset it to the declared schema."""
        self.overwrite(table, self._empty(table))

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        identity: str | None = None,
        prepartitioned: bool = False,
    ) -> None:
        """Overwrite the table with `df`, which must not be derived from it.

        If given, the `identity` column is filled with unique positive IDs. They are generated
        in the write task, so a retry cannot duplicate them. Set `prepartitioned` to skip the
        shuffle when `df` is already partitioned by month.
        """
        output_df = _repartition_for_write(table, table.conform(df), prepartitioned)
        if identity:
            output_df = output_df.select(
                (F.monotonically_increasing_id() + 1).alias(identity), "*"
            )
        self._finish_interrupted(table)
        self._overwrite_all(table, output_df)

    def rewrite(
        self, table: Table, df: DataFrame, prepartitioned: bool = False
    ) -> None:
        """Overwrite the table via a staging directory, so `df` may be derived from the table."""
        output_df = _repartition_for_write(table, table.conform(df), prepartitioned)
        with self._files.working_folder(
            f"{self.location}/_staging/{table.name}"
        ) as staging_dir:
            output_df.write.options(**COMPRESSION_OPTIONS).parquet(
                f"{staging_dir}/rows"
            )
            self._files.touch(f"{staging_dir}/PENDING")
            self._publish(table, staging_dir)

    def replace(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Atomically delete the rows matching `keys_df` and insert `df`.

        Normally only `df` and `keys_df` are written. A table with an outdated schema or
        partitioning is rewritten once, with nulls in any new columns.
        """
        table_df = self._scan(table)
        existing_df = table_df.drop(MONTH_COLUMN)
        incoming_df = table.conform(df)
        merged_df = table.conform(
            replace_by_key(table.conform(existing_df), incoming_df, keys_df)
        )
        aligned_df = merged_df.limit(0).unionByName(
            incoming_df, allowMissingColumns=True
        )
        required_columns = {*table.schema.names, *existing_df.columns}
        target_types = {
            name: dtype for name, dtype in merged_df.dtypes if name in required_columns
        }
        needs_partitioning = table.month_of and MONTH_COLUMN not in table_df.columns
        needs_migration = needs_partitioning or target_types != dict(existing_df.dtypes)
        revisions = self._revisions(table)
        if not revisions and table_df.isEmpty():
            self.overwrite(table, aligned_df)
        elif needs_migration or len(revisions) >= MAX_REVISIONS:
            self.rewrite(table, merged_df)
        else:
            self._revise(table, aligned_df, keys_df)

    def compact(self, table: Table) -> bool:
        """Merge the table's revisions into its base files and return whether there were any."""
        has_revisions = self.exists(table) and bool(self._revisions(table))
        if has_revisions:
            self.rewrite(table, self.read(table))
        return has_revisions

    def append_new(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append only the rows whose key is not yet in the table, making the append idempotent.

        Rows with the same key must share a month, because only the incoming months are scanned.
        """
        incoming_df = table.conform(df)
        if not self.exists(table):
            self.overwrite(table, incoming_df)
            return
        self.add_columns(table, incoming_df)
        months = get_month_partitions(table, incoming_df) if table.month_of else None
        self.append(
            table,
            incoming_df.join(self.read(table, months), list(key_columns), "left_anti"),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to an existing table that already has all of its columns."""
        template_df = self.read(table).limit(0)
        aligned_df = template_df.unionByName(
            table.conform(df), allowMissingColumns=True
        )
        if revisions := self._revisions(table):
            self._revise(table, aligned_df, template_df.select(*revisions[-1].key))
            return
        # Hadoop commits all completed task output it finds under the attempt ID. With the
        # default ID, that would include output left behind by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        writer = _create_writer(
            table, _repartition_for_write(table, aligned_df)
        ).options(**attempt_options)
        writer.parquet(self.path(table), "append")

    def overwrite_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, which is overwritten on replay."""
        table.conform(df).write.parquet(
            f"{self.path(table)}/{BATCH_ID_COLUMN}={batch_id}", "overwrite"
        )

    def add_columns(
        self, table: Table, template_df: DataFrame | None = None
    ) -> list[str]:
        """Add missing columns from the declared schema, or from `template_df`, and return their names.

        Existing rows get nulls. The table is rewritten with the declared types and partitioning
        only if its schema or partitioning needs to change.
        """
        table_df = self._scan(table)
        existing_df = table_df.drop(MONTH_COLUMN)
        target_schema_df = (
            self._empty(table) if template_df is None else template_df.limit(0)
        )
        evolved_df = table.conform(existing_df).unionByName(
            target_schema_df, allowMissingColumns=True
        )
        needs_partitioning = table.month_of and MONTH_COLUMN not in table_df.columns
        if needs_partitioning or dict(evolved_df.dtypes) != dict(existing_df.dtypes):
            self.rewrite(table, evolved_df)
        return [name for name in evolved_df.columns if name not in existing_df.columns]

    def _scan(self, table: Table, filter_keys_df: DataFrame | None = None) -> DataFrame:
        if not self.exists(table):
            return self._empty(table)
        base_df = self.spark.read.parquet(self.path(table))
        if filter_keys_df is not None:
            base_df = skew.bloom_prefilter(base_df, filter_keys_df)
        if not (revisions := self._revisions(table)):
            return base_df
        # Use the latest schema, since each revision includes all columns of earlier ones.
        schema = self.spark.read.parquet(f"{revisions[-1].folder}/rows").schema
        added_df = self.spark.read.schema(schema).parquet(
            *(f"{r.folder}/rows" for r in revisions)
        )
        for key_columns in sorted({revision.key for revision in revisions}):
            key_paths = [
                f"{revision.folder}/keys"
                for revision in revisions
                if revision.key == key_columns
            ]
            key_schema = StructType([schema[name] for name in (*key_columns, REVISION)])
            keys_df = self.spark.read.schema(key_schema).parquet(*key_paths)
            key_count = sum(self._count_keys(path, key_schema) for path in key_paths)
            deletes_df = skew.broadcast_by_row_count(keys_df, key_count)
            key_conditions = [
                added_df[name] == deletes_df[name] for name in key_columns
            ]
            added_df = added_df.join(
                deletes_df,
                [*key_conditions, added_df[REVISION] < deletes_df[REVISION]],
                "anti",
            )
            base_df = skew.anti_join_keys(
                base_df, keys_df.select(*key_columns), key_count
            )
        return added_df.drop(REVISION).unionByName(base_df, allowMissingColumns=True)

    def _count_keys(self, path: str, schema: StructType) -> int:
        """Return a revision's key count, which is cached because revisions are immutable."""
        if path not in self._key_counts:
            self._key_counts[path] = (
                self.spark.read.schema(schema).parquet(path).count()
            )
        return self._key_counts[path]

    def _revisions(self, table: Table) -> list[_Revision]:
        revisions = []
        for marker in self._files.glob(f"{self.path(table)}/_revisions/*/COMPLETE"):
            revision_dir = marker.rpartition("/")[0]
            revision_number, _, *key_columns = revision_dir.rpartition("/")[2].split(
                "-"
            )
            revisions.append(
                _Revision(int(revision_number), tuple(key_columns), revision_dir)
            )
        return sorted(revisions)

    def _revise(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        revision_number = len(self._revisions(table)) + 1
        revision_name = "-".join(
            [str(revision_number), uuid.uuid4().hex, *keys_df.columns]
        )
        revision_dir = f"{self.path(table)}/_revisions/{revision_name}"

        def write(subdir: str, part_df: DataFrame) -> None:
            output_df = part_df.withColumn(REVISION, F.lit(revision_number)).hint(
                "rebalance"
            )
            output_df.write.options(**COMPRESSION_OPTIONS).parquet(
                f"{revision_dir}/{subdir}"
            )

        rows_df = df.withColumn(MONTH_COLUMN, table.month()) if table.month_of else df
        run_concurrently(
            self.spark, lambda: write("rows", rows_df), lambda: write("keys", keys_df)
        )
        self._files.touch(f"{revision_dir}/COMPLETE")

    def _empty(self, table: Table) -> DataFrame:
        return table.with_missing_columns(self.spark.range(0).select()).limit(0)

    def _store_empty(self, table: Table, template_df: DataFrame) -> None:
        output_dir = (
            f"{self.path(table)}/{MONTH_COLUMN}={UNDATED_PARTITION}"
            if table.month_of
            else self.path(table)
        )
        template_df.drop(MONTH_COLUMN).limit(0).write.parquet(output_dir, "overwrite")

    def _overwrite_all(self, table: Table, df: DataFrame) -> None:
        writer = _create_writer(table, df).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), "overwrite")
        if not self._files.exists(f"{self.path(table)}/[!_.]*"):
            self._store_empty(table, df)

    def _publish(self, table: Table, staging_dir: str) -> None:
        self._overwrite_all(table, self.spark.read.parquet(f"{staging_dir}/rows"))
        self._files.rename(f"{staging_dir}/PENDING", f"{staging_dir}/PUBLISHED")

    def _finish_interrupted(self, table: Table) -> None:
        for marker in self._files.glob(
            f"{self.location}/_staging/{table.name}/*/PENDING"
        ):
            if not self._recover:
                raise IncompleteOverwriteError(
                    f"{self.path(table)} awaits the end of a job, or its rerun"
                )
            self._publish(table, marker.rpartition("/")[0])


def get_month_partitions(table: Table, df: DataFrame) -> list[int]:
    """Return the distinct month partitions of `df`. There are few enough to collect safely."""
    return [row[0] for row in df.select(table.month()).distinct().collect()]


def _month_partition_filter(months: Iterable[int]) -> Column:
    return F.col(MONTH_COLUMN).isin(list(months))


def _repartition_for_write(
    table: Table, df: DataFrame, prepartitioned: bool = False
) -> DataFrame:
    """Rebalance by month to avoid small files. Months too large for one task are split."""
    if not table.month_of:
        return df
    with_month_df = df.withColumn(MONTH_COLUMN, table.month())
    return (
        with_month_df
        if prepartitioned
        else with_month_df.hint("rebalance", MONTH_COLUMN)
    )


def _create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    writer = df.write.options(**COMPRESSION_OPTIONS)
    return writer.partitionBy(MONTH_COLUMN) if table.month_of else writer
