"""Compare distributed ranks, scans and salted joins with brute-force results on skewed data."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from ordermart.operators import facts, ordered, ranking, reports, skew
from tests.support import frame, sort_rows, settings, collect_tuples

SCHEMA = "key STRING, tick INT, value INT"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 40 + ["", "a", "a", "b", "b", "b"]
    ticks = rng.sample(range(1000), len(keys))
    values = [rng.choice([None] * 9 + [1, 1, -4]) for _ in keys]
    return list(zip(keys, ticks, values, strict=True))


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: row[1])
    return [
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in rows}
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_group_scans_match_python_reference(request, session, rows):
    df = frame(request.getfixturevalue(session), SCHEMA, rows)
    value_col = F.col("value")
    scan_result = ordered.OrderedGroups.of(df, ["key"], ["tick"]).scan(
        last=ordered.previous(value_col),
        after=ordered.following("value"),
        before=ordered.total_before(value_col),
        size=ordered.group_total(F.lit(1)),
    )
    expected = []
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            prior_values = [v for _, _, v in group[:index] if v is not None]
            next_row = (
                {"value": group[index + 1][2]} if index + 1 < len(group) else None
            )
            expected.append(
                (
                    *row,
                    (prior_values or [None])[-1],
                    next_row,
                    sum(prior_values),
                    len(group),
                )
            )
    assert scan_result.sliced == (session == "cluster_like")
    assert sort_rows(collect_tuples(scan_result.rows)) == sort_rows(expected)


def test_forward_fills_across_all_null_slices(cluster_like):
    df = frame(
        cluster_like, SCHEMA, [("k", 0, 7)] + [("k", n, None) for n in range(1, 100)]
    )
    groups = ordered.OrderedGroups.of(df, ["key"], ["tick"])
    actual = collect_tuples(
        groups.scan(last=ordered.previous(F.col("value"))).rows, "last"
    )
    assert Counter(actual) == {(None,): 1, (7,): 99}


def test_hot_key_is_split_across_window_partitions(cluster_like, rows):
    groups = ordered.OrderedGroups.of(
        frame(cluster_like, SCHEMA, rows), ["key"], ["tick"]
    )
    assert (
        max(Counter(collect_tuples(groups.frame, "key", ranking.SLICE)).values()) < 100
    )


def test_collapse_runs_matches_python_reference(cluster_like, rows):
    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        start_ticks = [run[0][1] for run in runs] + [None]
        expected += [
            (*run[0], n, len(run), start_ticks[n])
            for n, run in enumerate(runs, start=1)
        ]
    actual_df = ordered.collapse_runs(
        frame(cluster_like, SCHEMA, rows), ["key"], ["tick"], ["value"]
    )
    assert sort_rows(collect_tuples(actual_df)) == sort_rows(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_independent_of_input_partitioning(
    cluster_like, rows, partitions
):
    df = frame(cluster_like, SCHEMA, rows).repartition(partitions)
    actual = collect_tuples(
        ranking.number_rows(df, [F.desc("tick")], "n", after=2**40), "n", "tick"
    )
    ticks = sorted((tick for _, tick, _ in rows), reverse=True)
    assert sorted(actual) == list(enumerate(ticks, start=2**40 + 1))


def test_ties_across_slices_get_same_dense_rank(cluster_like):
    values = [9, 8] + [5] * 150 + [3, 3, 1] + [None] * 60
    df = frame(cluster_like, "tick INT, value INT", list(enumerate(values)))
    actual = collect_tuples(
        ranking.dense_rank(df, "value", "rank", spread_by="tick"), "value", "rank"
    )
    assert len(actual) == len(values)
    assert set(actual) == {(9, 1), (8, 2), (5, 3), (3, 4), (1, 5), (None, 6)}


def test_running_totals_preserve_decimal_precision(cluster_like):
    unscaled_values = [10**32 + n for n in range(60)]
    amounts = [
        (tick, Decimal(f"{unscaled}e-14"))
        for tick, unscaled in enumerate(unscaled_values)
    ]
    df = frame(cluster_like, "tick INT, amount DECIMAL(38,14)", amounts)
    actual = collect_tuples(
        ranking.accumulate(df, ["tick"], "amount"), "position", "running_total"
    )
    expected_totals = [Decimal(f"{total}e-14") for total in accumulate(unscaled_values)]
    assert sorted(actual) == list(enumerate(expected_totals, start=1))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(cluster_like, rows, how):
    df = frame(cluster_like, SCHEMA, rows)
    lookup_df = frame(
        cluster_like, "key STRING, label INT", [("hot", 1), ("a", 2), (None, 3)]
    )
    actual_df = skew.salted_join(df, lookup_df, ["key"], "tick", how)
    expected_df = df.join(lookup_df, "key", how)
    assert sort_rows(collect_tuples(actual_df)) == sort_rows(
        collect_tuples(expected_df)
    )


def test_salted_join_distributes_hot_key_across_partitions(cluster_like, rows):
    df = frame(cluster_like, SCHEMA, rows)
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = skew.salted_join(df, df.groupBy("key").count(), ["key"], "tick")
        partition_sizes = Counter(
            collect_tuples(joined_df.withColumn("task", F.spark_partition_id()), "task")
        )
    assert max(partition_sizes.values()) < len(rows) / 4


def test_oversized_order_triggers_aqe_skew_join(cluster_like, capsys):
    headers_df = cluster_like.range(5_000).selectExpr(
        "string(id) AS order_id",
        "'EUR' AS currency",
        "0.0 AS shipping_cost",
        "now() AS order_date",
    )
    lines_df = cluster_like.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS order_id",
        "string(id % 100) AS product_id",
        *("1.0 AS quantity", "decimal(id) AS unit_price", "0.0 AS discount_pct"),
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(cluster_like, low_threshold_conf):
        revenue_df = (
            facts.line_facts(headers_df, lines_df)
            .groupBy("product_id")
            .agg(reports.revenue())
        )
        assert len(revenue_df.collect()) == 100
        revenue_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_exceeding_max_hot_keys_preserves_all_rows(cluster_like, rows, monkeypatch):
    df = frame(cluster_like, SCHEMA, rows)
    expected = collect_tuples(ordered.collapse_runs(df, ["key"], ["tick"], ["value"]))
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    actual = collect_tuples(ordered.collapse_runs(df, ["key"], ["tick"], ["value"]))
    assert sort_rows(actual) == sort_rows(expected)
