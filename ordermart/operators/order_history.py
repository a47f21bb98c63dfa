"""Build order audit trails to preserve history that upserts would otherwise overwrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import with_order_defaults
from ordermart.operators.feed import drop_redeliveries, explode_lines
from ordermart.operators.ordered import OrderedGroups, previous, collapse_runs
from ordermart.session import materialize

# Two lines are considered equal if they match on these columns.
LINE_IDENTITY = ("product_id", "quantity", "unit_price", "discount_pct")


def status_periods(headers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per interval during which an order's status was unchanged.

    Records are ordered by event time (`updated_at`), regardless of when they arrived. The stored
    header has a null `feed_id`, so it sorts first on a tie.
    """
    status_cols = ["order_id", "updated_at", "status"]
    feed_events = feed.select(*status_cols, "feed_id").distinct()
    events = headers.select(*status_cols).unionByName(
        feed_events, allowMissingColumns=True
    )
    valid_events = events.where("order_id IS NOT NULL AND updated_at IS NOT NULL")
    return collapse_runs(
        valid_events, ["order_id"], ["updated_at", "feed_id"], ["status"]
    ).select(
        "order_id",
        F.col("run_no").cast("int").alias("step"),
        "status",
        F.col("updated_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
    )


def capture_changes(
    headers: DataFrame, lines: DataFrame, feed: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the changed `fields` and added and removed line counts for each feed version.

    Each version is compared with the previous one, starting from the stored header. Equal lines
    are matched one to one, regardless of position: each counts +1 for its own version and -1 for
    the next, so the net counts give the lines added or removed.
    """
    feed_versions = materialize(drop_redeliveries(feed.where("order_id IS NOT NULL")))
    all_versions = with_order_defaults(
        headers.unionByName(feed_versions, allowMissingColumns=True)
    )
    with_previous = OrderedGroups.of(
        all_versions.select("order_id", "feed_id", *fields), ["order_id"], ["feed_id"]
    ).scan(before=previous(F.struct("feed_id", *fields)))
    before = F.col("before")
    changed_fields = [
        F.when(before.isNotNull() & ~F.col(name).eqNullSafe(before[name]), name)
        for name in sorted(fields)
    ]
    previous_key = F.when(before.isNotNull(), F.struct("order_id", "before.feed_id"))
    header_changes = materialize(
        with_previous.rows.where("feed_id IS NOT NULL").select(
            "feed_id",
            "order_id",
            previous_key.alias("earlier"),
            F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        )
    )

    feed_lines = explode_lines(feed_versions).select(
        "order_id", "feed_id", *LINE_IDENTITY
    )
    previous_lines = (
        lines.unionByName(feed_lines, allowMissingColumns=True)
        .select(F.struct("order_id", "feed_id").alias("earlier"), *LINE_IDENTITY)
        .join(header_changes, "earlier")
    )
    count_delta = F.col("surplus")
    line_changes = (
        feed_lines.select("feed_id", *LINE_IDENTITY, F.lit(1).alias("surplus"))
        .union(previous_lines.select("feed_id", *LINE_IDENTITY, F.lit(-1)))
        .groupBy("feed_id", *LINE_IDENTITY)
        .agg(F.sum(count_delta).alias("surplus"))
        .where(count_delta != 0)
        .groupBy("feed_id")
        .agg(
            F.sum(F.greatest(count_delta, F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("lines_removed"),
        )
    )
    is_unchanged = (F.size("changed_fields") == 0) & F.isnull("lines_added")
    change_type = (
        F.when(F.isnull("earlier"), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    return header_changes.join(line_changes, "feed_id", "left").select(
        *("feed_id", "order_id", change_type.alias("change_type"), "changed_fields"),
        *(F.zeroifnull(name).alias(name) for name in ("lines_added", "lines_removed")),
    )
