"""Tests for join and ordering operators that spread hot keys and large groups across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from panelforge import limits
from panelforge.operators.joins import fits_broadcast, lookup_join
from panelforge.operators.lags import add_calendar_lags
from panelforge.operators.ordering import label_encode, add_prefix_sums
from panelforge.sources.tables import create_small_df
from tests.comparing import assert_same_rows


def test_string_size_counts_towards_broadcast_limit(spark, set_conf):
    set_conf(limits.BROADCAST_BYTES.key, 1000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1).withColumn("text", repeat(lit("x"), 2000)))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, set_conf, hot_key
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(3000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))

    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert joined_pdf[joined_pdf["id"] % 3 == 0].groupby("task").size().max() < 600


def test_prefix_sums_match_exclusive_running_sum(spark, either_size):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), key, rng.randrange(5))
        for key in rng.sample(range(999), 400)
    ]
    df = create_small_df(spark, rows, "part string, key int, weight long")
    actual = add_prefix_sums(
        df, {"before": col("weight")}, ["key"], by=["part"]
    ).collect()
    assert len(actual) == len(rows)
    for part, key, _, prefix_sum in actual:
        assert prefix_sum == sum(w for p, k, w in rows if p == part and k < key)


def test_label_encode_orders_by_code_point(spark, either_size):
    names = ["b", "B", "", None, "b", "\U0001f381", "Ａ", "é", "é"]
    df = create_small_df(spark, [(name,) for name in names], "name string")
    distinct = sorted(set(names) - {None})
    encoded = label_encode(df, "name", "code").collect()
    assert len(encoded) == len(names)
    assert dict(encoded) == {
        None: None,
        **{name: code for code, name in enumerate(distinct)},
    }


def test_calendar_lags_are_null_for_missing_periods(spark):
    rows = [(1, 0, 5), (1, 1, 6), (1, 4, 7), (2, 3, 8)]
    series_df = create_small_df(spark, rows, "key int, t int, x int")
    lagged_df = add_calendar_lags(series_df, {"x": [1, 3]}, ["key"], "t").orderBy(
        "key", "t"
    )
    expected = [(None, None), (5, None), (None, 6), (None, None)]
    assert lagged_df.select("x_lag_1", "x_lag_3").collect() == expected
