"""Test that jobs avoid unnecessary shuffles and broadcasts without losing rows."""

import pytest
from pyspark.sql import functions as F
from ordermart.operators import quality, skew
from ordermart.sources.export_files import read_documents
from ordermart.sources.warehouse import Table
from tests.support import settings, collect_tuples

ITEMS = Table("items", "id STRING, number BIGINT")


def items(spark, *range_args):
    return spark.range(*range_args).select(
        F.col("id").cast("string"), F.col("id").alias("number")
    )


def numbers(df):
    return sorted(number for (number,) in collect_tuples(df, "number"))


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(("words", "most"), [(skew.FILTER_WORDS, 110), (1, 10_000)])
def test_bloom_prefilter_drops_most_non_matches_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    df = items(spark, 10_000)
    keys_df = items(spark, 0, 10_000, 100).selectExpr("int(number)")
    candidates, rejected = (
        numbers(skew.bloom_prefilter(df, keys_df, how)) for how in ("semi", "anti")
    )
    assert set(range(0, 10_000, 100)) <= set(candidates) and len(candidates) <= most
    assert sorted(candidates + rejected) == list(range(10_000))


def test_key_lookup_and_max_key_use_only_current_rows(spark, warehouse):
    warehouse.overwrite(ITEMS, items(spark, 10))
    warehouse.replace(ITEMS, items(spark, 7, 8), items(spark, 7, 10).select("id"))
    warehouse.replace(ITEMS, items(spark, 1, 2), items(spark, 1, 3).select("id"))
    keys_df = items(spark, 1, 9).select("id")
    assert numbers(warehouse.read_matching(ITEMS, keys_df)) == [1, 3, 4, 5, 6, 7]
    assert warehouse.greatest_key(ITEMS, "number") == 7


def test_large_replaced_key_set_is_not_broadcast(spark, warehouse, capsys):
    warehouse.overwrite(ITEMS, items(spark, 249_990, 250_010))
    warehouse.replace(ITEMS, items(spark, 2), items(spark, 250_008).select("id"))
    current_df = warehouse.read(ITEMS)
    broadcasts = [
        line
        for line in get_query_plan(current_df, capsys).split("\n")
        if "BroadcastEx" in line
    ]
    assert not any("string" in line for line in broadcasts)
    assert numbers(current_df) == [0, 1, 250_008, 250_009]


@pytest.mark.parametrize("words", [skew.FILTER_WORDS, 1])
def test_prefiltered_anti_join_matches_plain_anti_join(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    df = spark.range(600).selectExpr(
        "string(nullif(id % 7, 0)) AS id", "id % 300 AS number"
    )
    keys_df = df.where("number % 3 = 0 AND NOT id <=> '2'")
    result_df = skew.anti_join_keys(df, keys_df, skew.MAX_REBROADCAST_KEYS + 1)
    assert numbers(result_df) == numbers(df.join(keys_df, keys_df.columns, "left_anti"))


@pytest.mark.parametrize("hot_key_rows", ["50", "50000"])
def test_salted_join_colocates_rows_by_partition_expression(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    df = spark.range(3_000).selectExpr("id AS number", "if(id < 1000, id, 0) AS day")
    lookup_df = spark.range(0, 1_100, 2).selectExpr("id AS day", "-id AS name")
    month = F.expr("int(day div 100)")
    with settings(spark, {skew.HOT_KEY_ROWS: hot_key_rows}):
        joined_df = skew.salted_join(df, lookup_df, ["day"], "number", gather_by=month)
        actual = collect_tuples(
            joined_df.select("number", "name", month, F.spark_partition_id())
        )
    expected = collect_tuples(df.join(lookup_df, "day", "left"), "number", "name")
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert len({row[2:] for row in actual if row[2] > 0}) == 9
    assert 1 < len({row[3] for row in actual if row[2] == 0}) <= 5


def test_scorecard_partition_count_scales_with_line_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    headers = spark.sql(
        "SELECT '1' AS order_id, now() AS order_date, 'USD' AS currency"
    )
    lines = spark.range(30 * cores).selectExpr(
        *("id AS line_id", "if(id < 5, NULL, '1') AS order_id", "'pen' AS product_id"),
        *("'Office' AS category", "2 AS unit_price", "0 AS discount_pct"),
    )
    plan = get_query_plan(quality._count_category_variants(headers, lines, {}), capsys)
    assert f", {3 * cores}), REPARTITION_BY_NUM" in plan
    actual = collect_tuples(
        quality.monthly_scorecard(headers, lines), "line_count", "duplicate_line"
    )
    assert actual == [(30 * cores - 5, 30 * cores - 6)]


def test_small_export_files_are_packed_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        (tmp_path / f"{i}_orders.json").write_text("[]")
    new_session = spark.newSession()
    assert read_documents(new_session, str(tmp_path)).count() == 100 * cores
    assert new_session.read.text(str(tmp_path)).rdd.getNumPartitions() <= cores + 1
