"""Check key and validity interval constraints that Parquet tables cannot enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.customers import is_valid_on

# Sentinel for open-ended intervals, greater than the epoch day of any date.
_OPEN_END = 2**31


def find_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return not-null constraint violations as `key_value` and `row_count`."""
    return _count_by_key(df.where(F.isnull(key)), key)


def find_orphan_keys(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return foreign key violations as `key_value` and `row_count`. Null keys are ignored."""
    parent_keys = parent.select(F.col(key).alias("key_value")).distinct()
    return _count_by_key(df.where(F.isnotnull(key)), key).join(
        parent_keys, "key_value", "left_anti"
    )


def find_duplicate_keys(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return keys that are not unique within `group_cols`, with the number of affected rows."""
    duplicates = _count_by_key(df.where(F.isnotnull(key)), key, *group_cols).where(
        "row_count > 1"
    )
    return duplicates.groupBy("key_value").agg(F.sum("row_count").alias("row_count"))


def audit(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Union constraint violations into one DataFrame, labelled by rule name."""
    labelled = [
        df.select(
            F.lit(rule).alias("rule"), F.col("key_value").cast("string"), "row_count"
        )
        for rule, df in violations.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def find_interval_violations(versions: DataFrame) -> DataFrame:
    """Find customers with overlaps, gaps, empty intervals or not exactly one current version.

    Versions are pre-aggregated by start date, so the number of dates bounds each window partition.
    """
    start, end = F.col("start"), F.col("end")
    start_day = F.when(
        is_valid_on(F.col("effective_date")), F.unix_date("effective_date")
    )
    intervals = (
        versions.where(F.isnotnull("customer_id"))
        .groupBy("customer_id", start_day.alias("start"))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("is_current") == 1).alias("current"),
            F.max(F.coalesce(F.unix_date("expiration_date"), F.lit(_OPEN_END))).alias(
                "end"
            ),
        )
        .withColumn("end", F.when(start.isNotNull(), end))
    )
    window = Window.partitionBy("customer_id").orderBy("start")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = start.isNotNull() & (
        (F.col("versions") > 1)
        | (start <= max_previous_end)
        | (F.lead(start).over(window) <= end)
    )
    interval_checks = intervals.withColumns(
        {
            "empty": F.when(start.isNull(), F.col("versions")).otherwise(0),
            "overlapping": F.when(has_overlap, F.col("versions")).otherwise(0),
            "gap": F.greatest(start - max_previous_end - 1, F.lit(0)),
        }
    )
    return (
        interval_checks.groupBy("customer_id")
        .agg(
            F.sum("versions").alias("version_count"),
            F.sum("current").alias("current_count"),
            F.sum("empty").alias("empty_count"),
            F.sum("overlapping").alias("overlap_count"),
            F.sum("gap").alias("gap_days"),
        )
        .where(
            "current_count != 1 OR empty_count > 0 OR overlap_count > 0 OR gap_days > 0"
        )
    )


def _count_by_key(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    grouped = df.groupBy(F.col(key).alias("key_value"), *group_cols)
    return grouped.agg(F.count("*").alias("row_count"))
