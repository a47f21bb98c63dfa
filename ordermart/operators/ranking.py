"""Global row numbers, ranks and running totals without a single-partition sort.

The table is range-partitioned into slices by its sort order. Each slice is processed independently
and then offset by the total of the preceding slices, which requires only one value per slice.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermart.session import materialize

SLICE = "_slice"
_ROW = "_row"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def slice_in_order(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by `order_by` and add each row's partition ID as `SLICE`."""
    return _sorted_slices(df, order_by).drop(_ROW)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in sort order, starting at `after` + 1."""
    sliced = _sorted_slices(df, order_by)
    slice_sizes = _aggregate_slices(sliced, F.count("*").alias("size"))
    position = _slice_offsets(slice_sizes, "size", "BIGINT") + F.col(_ROW) + (after + 1)
    return sliced.withColumn(output_col, position).drop(SLICE, _ROW)


def accumulate(df: DataFrame, order_by: SortOrder, amount_col: str) -> DataFrame:
    """Add `position`, `running_total` and `grand_total` for a non-null decimal column."""
    sliced = _sorted_slices(df, order_by)
    stats = _aggregate_slices(
        sliced, F.count("*").alias("size"), F.sum(amount_col).alias("total")
    )
    window = (
        Window.partitionBy(SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Reserve one digit of precision for the carry, or Spark would reduce the scale when adding.
    data_type = f"DECIMAL(37,{df.schema[amount_col].dataType.scale})"
    local_total = F.sum(amount_col).over(window).cast(data_type)
    columns = {
        "position": _slice_offsets(stats, "size", "BIGINT") + F.col(_ROW) + 1,
        "running_total": _slice_offsets(stats, "total", data_type) + local_total,
        "grand_total": sliced.agg(F.sum(amount_col)).scalar(),
    }
    return sliced.withColumns(columns).drop(SLICE, _ROW)


def dense_rank(
    df: DataFrame, measure: str, output_col: str, spread_by: str
) -> DataFrame:
    """Rank by `measure` descending; ties share a rank and no rank is skipped.

    `spread_by` lets a large group of tied rows span several slices without affecting the rank.
    The result is sorted by rank and then by `spread_by`.
    """
    sliced = slice_in_order(df, [F.desc(measure), spread_by])
    value = F.struct(measure)
    stats = _aggregate_slices(
        sliced,
        F.max(value).alias("first"),
        F.min(value).alias("last"),
        F.count_distinct(value).alias("ranks"),
    )
    offsets, max_rank, prev_value = {}, 0, None
    for row in stats:
        offsets[row[SLICE]] = max_rank - 1 if row.first == prev_value else max_rank
        max_rank = offsets[row[SLICE]] + row.ranks
        prev_value = row.last
    local_rank = F.dense_rank().over(Window.partitionBy(SLICE).orderBy(F.desc(measure)))
    # Use the slice ID as the partition ID to avoid another global sort.
    return (
        sliced.repartitionById(max(offsets, default=0) + 1, SLICE)
        .withColumn(output_col, _lookup_by_slice(offsets, "BIGINT") + local_rank)
        .sortWithinPartitions(output_col, spread_by)
        .drop(SLICE)
    )


def top_n(df: DataFrame, measure: str, tiebreaker: str, n: int) -> DataFrame:
    """Return the `n` rows with the highest `measure`, with a 1-based `position`."""
    top_rows = df.orderBy(F.desc(measure), tiebreaker).limit(n)
    entry = F.struct(
        F.isnull(measure), -F.col(measure), tiebreaker, F.struct("*").alias("row")
    )
    collected = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return collected.select(F.posexplode("entries")).selectExpr(
        "pos + 1 AS position", "col.row.*"
    )


def greatest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key, after which new keys start; 0 for an empty table."""
    return df.agg(F.max(key_col)).first()[0] or 0


def _sorted_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_in_slice = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    return materialize(
        sorted_df.withColumns({SLICE: F.spark_partition_id(), _ROW: row_in_slice})
    )


def _aggregate_slices(sliced: DataFrame, *measures: Column) -> list[Row]:
    """Collect one aggregate row per slice, in order. Bounded by the shuffle partition count."""
    return sorted(
        sliced.groupBy(SLICE).agg(*measures).collect(), key=lambda row: row[SLICE]
    )


def _slice_offsets(stats: Sequence[Row], measure: str, data_type: str) -> Column:
    offsets, total = {}, 0
    with localcontext(prec=38):
        for row in stats:
            offsets[row[SLICE]] = total
            total += row[measure]
    return _lookup_by_slice(offsets, data_type)


def _lookup_by_slice(values: Mapping[int, int | Decimal], data_type: str) -> Column:
    values_csv = ",".join(
        str(values.get(n, 0)) for n in range(max(values, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(values_csv), ",").cast(f"ARRAY<{data_type}>"), F.col(SLICE)
    )
