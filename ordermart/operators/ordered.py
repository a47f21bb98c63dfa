"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here, rows with hot keys are first
range-partitioned into slices. The window function runs within each slice, and its result is
merged with that of the same function evaluated over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.operators.ranking import SLICE, slice_in_order
from ordermart.operators.skew import build_hot_key_predicate

_UNSLICED = -1
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function and the logic for merging its results across slices."""

    value: Column
    # (value, window) -> window expression, applied to either rows or slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # (value, sort key) -> aggregate that summarizes one slice.
    summary: Callable[[Column, Column], Column]
    # (result within the slice, result over the summaries or null) -> result over the full group.
    stitch: Callable[[Column, Column], Column]


def previous(value: Column) -> Scan:
    """Build a scan for the last preceding non-null value. Wrap it in a struct for a plain lag."""
    return Scan(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        stitch=F.coalesce,
    )


def following(*columns: str) -> Scan:
    """Build a scan for the next row's `columns` as a struct; null on the group's last row."""
    return Scan(
        F.struct(*columns),
        over=lambda v, window: F.lead(v).over(window),
        summary=F.min_by,
        stitch=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum over preceding rows; null on the group's first row."""
    return Scan(
        value,
        over=lambda v, window: F.max(v).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda v, _: F.max(v),
        stitch=F.greatest,
    )


def total_before(value: Column) -> Scan:
    """Build a scan for the sum over preceding rows; 0 on the group's first row."""
    return Scan(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
        ),
        summary=lambda v, _: F.sum(v),
        stitch=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def group_total(value: Column) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(
        value,
        over=lambda v, window: F.sum(v).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda v, _: F.sum(v),
        stitch=lambda local_sum, group_sum: F.coalesce(group_sum, local_sum),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped and ordered for scans. `order_by` must be unique within a group."""

    frame: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Split any hot-key groups into slices. Other rows only need a standard window."""
        is_hot = build_hot_key_predicate(df, group_by)
        if is_hot is None:
            return cls(df, group_by, order_by, sliced=False)
        hot_df = slice_in_order(df.where(is_hot), [*group_by, *order_by])
        unsliced_df = df.where(~is_hot).withColumn(SLICE, F.lit(_UNSLICED))
        return cls(unsliced_df.unionByName(hot_df), group_by, order_by, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all scan results so far, without the internal slice column."""
        return self.frame.drop(SLICE)

    def where(self, condition: Column) -> Self:
        """Filter rows for subsequent scans without recomputing the slices."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: Scan) -> Self:
        """Add one result column per scan."""
        partition_cols = [*self.group_by, SLICE] if self.sliced else self.group_by
        window = Window.partitionBy(*partition_cols).orderBy(*self.order_by)
        scanned = self.frame.withColumns(
            {n: s.over(s.value, window) for n, s in scans.items()}
        )
        if not self.sliced:
            return replace(self, frame=scanned)
        # Safe to broadcast: with one row per slice and hot group, the row count is bounded by
        # the number of shuffle partitions plus the number of hot keys.
        lookup = F.broadcast(self._across_slices(scans))
        joined = scanned.withColumn("_piece", F.struct(*partition_cols)).join(
            lookup, "_piece", "left"
        )
        merged_cols = {
            n: s.stitch(F.col(n), F.col("_carried")[n]) for n, s in scans.items()
        }
        return replace(
            self, frame=joined.withColumns(merged_cols).drop("_piece", "_carried")
        )

    def _across_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order_by)
        summaries = (
            self.frame.where(F.col(SLICE) != _UNSLICED)
            .groupBy(*self.group_by, SLICE)
            .agg(
                *(
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.group_by).orderBy(SLICE)
        scan_cols = [
            scan.over(F.col(name), window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            F.struct(*self.group_by, SLICE).alias("_piece"),
            F.struct(*scan_cols).alias("_carried"),
        )


def collapse_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal `tracked_cols` values.

    Adds `run_no` (1-based per group), `run_length` and `next_start`, which is the first
    `order_by` column of the next run, or null for the last run. Comparisons are null-safe.
    """
    state = F.struct(*tracked_cols)
    one = F.lit(1)
    start_col = order_by[0]
    run_starts = (
        OrderedGroups.of(df, group_by, order_by)
        .scan(
            _before=previous(state), _offset=total_before(one), _size=group_total(one)
        )
        .where(~state.eqNullSafe(F.col("_before")))
        .scan(_runs_before=total_before(one), _next=following(start_col, "_offset"))
    )
    return run_starts.rows.select(
        *df.columns,
        (F.col("_runs_before") + 1).alias("run_no"),
        (F.coalesce("_next._offset", "_size") - F.col("_offset")).alias("run_length"),
        F.col("_next")[start_col].alias("next_start"),
    )
