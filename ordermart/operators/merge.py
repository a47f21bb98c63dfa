"""Deduplicate rows by key and merge source rows into a target DataFrame."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row by `order_by` for each non-null key, plus any per-key `aggregates`."""
    return _deduplicate_by_key(df, key, F.max_by, order_by, aggregates)


def keep_first_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row by `order_by` for each non-null key."""
    return _deduplicate_by_key(df, key, F.min_by, order_by, ())


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    # Use an aggregate instead of a window: partial aggregation reduces hot keys before the shuffle.
    value_cols = [name for name in df.columns if name != key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_copy")
    deduplicated = (
        df.where(F.isnotnull(key)).groupBy(key).agg(selected_row, *aggregates)
    )
    return deduplicated.select(key, "_copy.*", *deduplicated.columns[2:])


def replace_by_key(target: DataFrame, source: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the target rows that match `keys`, then append the source rows.

    `keys` is passed separately so that a key's target rows are deleted even if it has no source
    rows. Columns missing from either side are filled with nulls.
    """
    retained = target.join(keys, keys.columns, "left_anti").select(*target.columns)
    return retained.unionByName(source, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `source` into `target`, recording each row's outcome in `action`.

    Both inputs must be unique by `key_cols`. A matched row takes all source values ('replaced') or
    only the `update` columns ('updated'), including nulls. Unmatched source rows are 'inserted'
    and unmatched target rows are 'kept'. No rows are deleted.
    """
    value_cols = [name for name in target.columns if name not in key_cols]
    old = target.select(*key_cols, F.struct(*value_cols).alias("_old"))
    new = source.select(*key_cols, F.struct(*value_cols).alias("_new"))
    is_new = F.isnull("_old")
    in_source = F.isnotnull("_new")

    def merge_column(name: str) -> Column:
        use_source = in_source if update is None or name in update else is_new
        return F.when(use_source, F.col(f"_new.{name}")).otherwise(
            F.col(f"_old.{name}")
        )

    matched_action = "replaced" if update is None else "updated"
    action = (
        F.when(is_new, "inserted").when(in_source, matched_action).otherwise("kept")
    )
    return old.join(new, list(key_cols), "full").select(
        *key_cols,
        *(merge_column(name).alias(name) for name in value_cols),
        action.alias("action"),
    )
