"""Customer history as a type 2 slowly changing dimension (SCD), with point-in-time lookups.

A version is valid from its `effective_date` through its `expiration_date`, inclusive, and a null
expiration is open-ended. A version superseded on its first day expires before its effective date:
it is retained in the dimension but is not valid on any date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import utc_day
from ordermart.operators.ordered import collapse_runs
from ordermart.operators.ranking import number_rows
from ordermart.operators.skew import salted_join

NAME_AND_SEGMENT = ("full_name", "segment")
ATTRIBUTES_WITH_GEOGRAPHY = (*NAME_AND_SEGMENT, "region", "city", "country")
VALIDITY_COLUMNS = ("effective_date", "expiration_date", "is_current")
VERSION_ORDER = ("started_at", *NAME_AND_SEGMENT)


def validity_columns(start_col: str, next_start_col: str) -> list[Column]:
    """Build `VALIDITY_COLUMNS` from the start timestamps of a version and its successor."""
    return [
        utc_day(start_col).alias("effective_date"),
        F.date_sub(utc_day(next_start_col), 1).alias("expiration_date"),
        F.isnull(next_start_col).cast("int").alias("is_current"),
    ]


def is_valid_on(day: Column) -> Column:
    """Return a predicate that is true for versions valid on `day`."""
    return day.between(F.col("effective_date"), F.coalesce("expiration_date", day))


def extract_observations(
    orders: DataFrame, tracked_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Extract customer attributes, skipping orders with a null customer, date or tracked value."""
    attributes = [F.col(f"customer_{name}").alias(name) for name in tracked_cols]
    observations = orders.select(
        "customer_id", *attributes, "order_date", *passthrough_cols
    )
    for name in ("customer_id", "order_date", *tracked_cols):
        observations = observations.where(F.isnotnull(name))
    return observations


def version_starts(
    orders: DataFrame, tracked_cols: Sequence[str] = NAME_AND_SEGMENT
) -> DataFrame:
    """Return when each attribute combination was first seen for each customer.

    Reverting to an earlier combination does not create a new version.
    """
    combinations = extract_observations(orders, tracked_cols).groupBy(
        "customer_id", *tracked_cols
    )
    return combinations.agg(F.min("order_date").alias("started_at"))


def dim_customer(
    orders: DataFrame, tracked_cols: Sequence[str] = NAME_AND_SEGMENT
) -> DataFrame:
    """Build the dimension with one version per customer and distinct attribute combination.

    Surrogate keys start at 1 and are ordered by customer, then by start time.
    """
    versions = number_rows(
        version_starts(orders, tracked_cols),
        ["customer_id", "started_at", *tracked_cols],
        "customer_key",
    )
    # A version's successor has the next key, so a self-join avoids a per-customer window.
    successors = versions.select(
        (F.col("customer_key") - 1).alias("customer_key"),
        "customer_id",
        F.col("started_at").alias("next_start"),
    )
    return versions.join(successors, ["customer_key", "customer_id"], "left").select(
        "customer_key",
        "customer_id",
        *tracked_cols,
        *validity_columns("started_at", "next_start"),
    )


def change_history(
    observations: DataFrame, tracked_cols: Sequence[str], tiebreak: str
) -> DataFrame:
    """Build an audit trail from the output of `extract_observations`.

    Every change creates a version, including a change back to earlier values.
    """
    return collapse_runs(
        observations, ["customer_id"], ["order_date", tiebreak], tracked_cols
    ).select(
        "customer_id",
        F.col("run_no").alias("version_no"),
        *tracked_cols,
        *validity_columns("order_date", "next_start"),
        F.col("run_length").alias("order_count"),
    )


def latest_versions(orders: DataFrame) -> DataFrame:
    """Return each customer's current version without building the full dimension."""
    latest = F.max(F.struct(*VERSION_ORDER)).alias("version")
    return (
        version_starts(orders)
        .groupBy("customer_id")
        .agg(latest)
        .select(
            "customer_id",
            "version.full_name",
            "version.segment",
            utc_day("version.started_at").alias("effective_date"),
        )
    )


def effective_versions(orders: DataFrame) -> DataFrame:
    """Return the versions that are valid on at least one day, without surrogate keys.

    At most one version remains per customer and day, which bounds the window partition size.
    """
    latest_per_day = (
        version_starts(orders)
        .groupBy("customer_id", utc_day("started_at"))
        .agg(F.max(F.struct(*VERSION_ORDER)).alias("version"))
        .select("customer_id", "version.*")
    )
    next_start = F.lead("started_at").over(
        Window.partitionBy("customer_id").orderBy("started_at")
    )
    return latest_per_day.withColumn("next_start", next_start).select(
        "customer_id", *NAME_AND_SEGMENT, *validity_columns("started_at", "next_start")
    )


def current(versions: DataFrame) -> DataFrame:
    """Return the current versions of a dimension."""
    return versions.where("is_current = 1")


def as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the versions of a dimension that were valid on `day`."""
    return versions.where(is_valid_on(F.lit(day)))


def previous_segments(orders: DataFrame) -> DataFrame:
    """Return an SCD type 3 view with each customer's current and previous segment."""
    recency_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc, VERSION_ORDER)
    )
    # Spark also applies the row_number limit before the shuffle, so window partitions stay small.
    last_two_versions = (
        version_starts(orders)
        .withColumn("age", F.row_number().over(recency_window))
        .where("age <= 2")
    )
    return last_two_versions.groupBy("customer_id").agg(
        F.min_by("segment", "age").alias("segment"),
        F.max(F.when(F.col("age") == 2, F.col("segment"))).alias("previous_segment"),
        utc_day(F.max("started_at")).alias("effective_date"),
    )


def join_versions(
    customer_days: DataFrame, versions: DataFrame, how: str = "left"
) -> DataFrame:
    """Range join rows at customer-day grain to the versions valid on each day."""
    intervals = versions.withColumnRenamed("customer_id", "_holder")
    join_condition = (F.col("customer_id") == F.col("_holder")) & is_valid_on(
        F.col("order_date_key")
    )
    return customer_days.join(intervals, join_condition, how).drop("_holder")


def with_version(
    df: DataFrame,
    versions: DataFrame,
    columns: Sequence[str],
    spread_by: Column | str,
    gather_by: Column | None = None,
) -> DataFrame:
    """Add `columns` from the version valid on each row's `order_date_key`, plus `match_count`.

    The row count is preserved. If versions overlap, the first when sorted by `columns` is used.
    The range join runs on each customer's distinct days and intervals, so its cost scales with
    the number of days rather than rows. `gather_by` is passed through to `salted_join`.
    """
    join_keys = ["customer_id", "order_date_key"]
    intervals = (
        versions.where(is_valid_on(F.col("effective_date")))
        .groupBy("customer_id", "effective_date", "expiration_date")
        .agg(
            F.min(F.struct(*columns)).alias("_version"),
            F.count("*").alias("match_count"),
        )
    )
    daily_versions = (
        join_versions(df.select(*join_keys).distinct(), intervals, "inner")
        .groupBy(*join_keys)
        .agg(
            F.min("_version").alias("_version"),
            F.sum("match_count").alias("match_count"),
        )
    )
    return salted_join(
        df, daily_versions, join_keys, spread_by, gather_by=gather_by
    ).select(
        *df.columns, "_version.*", F.zeroifnull("match_count").alias("match_count")
    )


def enrich_facts(
    facts: DataFrame, versions: DataFrame, gather_by: Column | None = None
) -> DataFrame:
    """Add `order_date` and the `customer_key` valid on that date to each fact."""
    spread_by = F.struct("order_id", "product_id")
    enriched = with_version(facts, versions, ["customer_key"], spread_by, gather_by)
    return enriched.select(
        *facts.columns, F.col("order_date_key").alias("order_date"), "customer_key"
    )
