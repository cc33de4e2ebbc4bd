"""Tests for the panel and its features: hand-computed examples, invariants and query plans."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelforge import Config, InputPaths, build_features, build_panel, limits
from panelforge.columns import CELL_KEY, MONTH, ROW_KEY, SCORE_ID, TARGET, UNITS
from panelforge.operators import recency
from panelforge.operators.cleaning import clean_daily_sales, impute_from_donors
from panelforge.operators.features import build_feature_schema
from panelforge.operators.means import add_mean_lags
from panelforge.operators.monthly import ALL_MEASURES
from panelforge.operators.target import add_target, add_target_with_lags
from panelforge.operators.trends import (
    PRICE_TREND,
    REVENUE_TREND,
    add_past_trend,
    add_trend,
    compute_monthly_deltas,
)
from panelforge.queries.lags import CATEGORY_MEAN_LAGS_SQL, category_mean_lags
from panelforge.queries.recency import PAIR_LAST_SALE_GAP_SQL, pair_last_sale_gap
from panelforge.sources import schemas
from panelforge.sources.tables import load_table, create_small_df
from tests.comparing import assert_same_rows, run_sql

EXAMPLE_SALES = [
    (0, 0, 1, 100.0, 2.0),
    (0, 57, 1, 200.0, 1.0),
    (0, 2, 2, 2690.0, 10.0),
    (0, 2, 2, 2690.0, 10.0),
    (0, 2, 2, 2690.0, 5.0),
    (0, 3, 3, 2691.0, 1.0),
    (0, 3, 3, 50.0, 11.0),
    (0, 3, 3, -1.0, 1.0),
    (1, 2, 1, 300.0, -1.0),
    (1, 10, 1, 0.0, 4.0),
    (2, 2, 1, 400.0, 1.0),
    (2, 57, 2, 2690.0, 3.0),
]


def create_sales_df(spark, rows):
    return create_small_df(spark, rows, schemas.SALES.toDDL())


def test_targets_means_and_trends_match_hand_computed_values(spark):
    panel = build_panel(create_sales_df(spark, EXAMPLE_SALES), measures=ALL_MEASURES)
    panel = add_mean_lags(add_target(panel), ["all", "item"])
    df = add_trend(add_trend(panel, PRICE_TREND), REVENUE_TREND).rows()
    mean_cols = ["date_avg_item_cnt_lag_1", "date_item_avg_item_cnt_lag_2"]
    actual = df.select(
        *CELL_KEY,
        TARGET,
        *mean_cols,
        "delta_price_lag",
        F.round("delta_revenue_lag", 6),
    )
    assert actual.orderBy(*CELL_KEY).collect() == [
        (0, 2, 1, 0, None, None, 0, 0),
        (0, 2, 2, 20, None, None, 0, 0),
        (0, 57, 1, 3, None, None, 0, 0),
        (0, 57, 2, 0, None, None, 0, 0),
        (1, 2, 1, 0, 5.75, None, -0.25, 0.664192),
        (1, 11, 1, 4, None, None, 0, 0),
        (2, 2, 1, 1, 2, 1.5, -0.25, -1.022272),
        (2, 2, 2, 0, None, 10, 0, 0),
        (2, 57, 1, 0, None, 1.5, 0, 0),
        (2, 57, 2, 3, None, 10, 0, 0),
    ]


def test_recency_with_missing_months_matches_hand_computed_values(spark):
    units = [(0, 2, 0), (0, 3, 0), (1, 2, 0), (1, 3, 4), (2, 2, 1), (2, 3, 0)]
    units += [(5, 2, 0), (5, 3, 0), (5, 4, 2), (6, 3, 1), (6, 4, 0)]
    sales = create_sales_df(
        spark, [(month, shop, 1, 9.0, float(n)) for month, shop, n in units]
    )
    pairs = create_small_df(
        spark, [(0, 4, 1), (1, 2, 1), (2, 2, 1)], schemas.SCORE_PAIRS.toDDL()
    )
    panel = recency.add_first_appearance_ages(
        recency.add_item_last_sale_gap(
            recency.add_pair_last_sale_gap(build_panel(sales, pairs))
        )
    )
    df = add_target_with_lags(panel, [1, 3]).rows().orderBy(MONTH, SCORE_ID, "shop_id")
    assert df.drop("item_id", SCORE_ID, TARGET).collect() == [
        (0, 2, -1, -1, 0, 0, None, None),
        (0, 3, -1, -1, 0, 0, None, None),
        (1, 2, -1, -1, 1, 1, 0, None),
        (1, 3, -1, -1, 1, 1, 0, None),
        (2, 2, -1, 1, 2, 2, 0, None),
        (2, 3, 1, -1, 2, 2, 4, None),
        (5, 2, 3, 3, 5, 5, None, 1),
        (5, 3, 3, -1, 5, 5, None, 0),
        (5, 4, -1, -1, 0, 5, None, None),
        (6, 3, 1, 1, 6, 6, 0, None),
        (6, 4, 1, -1, 1, 6, 2, None),
        (34, 4, 28, 28, 29, 34, None, None),
        (34, 2, 29, -1, 34, 34, None, None),
        (34, 2, 0, -1, 34, 34, None, None),
    ]


def test_recency_and_lags_support_long_history(spark):
    sales = create_sales_df(spark, [(month, 2, 1, 9.0, 3.0) for month in (0, 70, 139)])
    pairs = create_small_df(spark, [(0, 2, 1)], schemas.SCORE_PAIRS.toDDL())
    panel = build_panel(sales, pairs, config=Config(score_month=140, lags=(1, 70, 71)))
    panel = recency.add_sale_recency(
        recency.add_first_appearance_ages(recency.add_pair_last_sale_gap(panel))
    )
    rows = add_target_with_lags(panel).rows().orderBy(MONTH).drop(*ROW_KEY).collect()
    assert rows[2:] == [
        (69, 139, 139, 69, 139, 69, 139, 3, None, None, None),
        (1, 140, 140, 1, 140, 1, 140, 0, 3, 3, None),
    ]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = clean_daily_sales(load_table(spark, awkward_dir, "daily_sales"))
    assert_same_rows(clean_daily_sales(cleaned), cleaned)


def test_negative_prices_are_imputed_with_donor_mean(spark):
    sales = create_sales_df(spark, EXAMPLE_SALES)
    for shop, expected_price in ((3, 1370.5), (99, None)):
        imputed_df = impute_from_donors(sales, col("shop_id") == shop).filter("imputed")
        assert imputed_df.select("item_price").collect() == [(expected_price,)]


def test_revenue_delta_is_null_when_all_sales_are_returned(spark):
    sales = create_sales_df(
        spark, [(0, 2, 1, 0.1, 1.0), (0, 2, 1, 0.2, 1.0), (1, 2, 1, 0.3, -1.0)]
    )
    deltas = compute_monthly_deltas(clean_daily_sales(sales), REVENUE_TREND)
    assert (
        deltas.select("shop_avg_revenue", "revenue_delta").collect()
        == [(0.0, None)] * 2
    )


def test_past_only_features_do_not_leak_current_or_future_data(spark, awkward_dir):
    def compute_features(sales):
        panel = add_mean_lags(
            build_panel(sales, measures=ALL_MEASURES), ["all", "item", "shop"]
        )
        panel = add_past_trend(recency.add_sale_recency(panel), REVENUE_TREND)
        return panel.rows().filter(col(MONTH) <= 15)

    sales = load_table(spark, awkward_dir, "daily_sales")
    altered_units = when((col(MONTH) >= 15) & (col(UNITS) <= 10), 3.0).otherwise(
        col(UNITS)
    )
    assert_same_rows(
        compute_features(sales.withColumn(UNITS, altered_units).repartition(7)),
        compute_features(sales),
    )


def test_heavily_duplicated_score_pair_preserves_all_rows(spark, awkward_dir, set_conf):
    set_conf(limits.TASK_ROWS.key, 50)
    expected = run_sql(PAIR_LAST_SALE_GAP_SQL, awkward_dir)
    assert_same_rows(pair_last_sale_gap(spark, awkward_dir), expected)


def test_skewed_category_is_salted_across_tasks(spark, awkward_dir, set_conf, capsys):
    set_conf(limits.BROADCAST_BYTES.key, 2000)
    set_conf(limits.TASK_ROWS.key, 10)
    lagged_df = category_mean_lags(spark, awkward_dir)
    lagged_df.explain()
    assert re.search(r"hashpartitioning\([^\n]*category_salt", capsys.readouterr().out)
    assert_same_rows(lagged_df, run_sql(CATEGORY_MEAN_LAGS_SQL, awkward_dir))


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return build_features(
        InputPaths(small_dir).read(spark), replace(Config(), lags=(1, 4))
    )


def test_feature_schema_matches_configured_lags(features):
    expected = build_feature_schema(Config(lags=(1, 4)))
    assert len(expected) == 27
    assert features.drop(SCORE_ID).dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected
    ]


def test_expanded_rows_are_never_shuffled_or_sorted(features, capsys):
    features.explain()
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    # Plans are printed depth-first, so operators downstream of the expanding join appear before it.
    downstream_plan = plan[
        : re.search(r"BroadcastHashJoin \[[^\]]*_wanted", plan).start()
    ]
    assert "ShuffledHashJoin" in downstream_plan
    assert not re.search("Exchange|Sort|Window", downstream_plan)


def test_cleaning_filters_are_pushed_down(spark, small_dir, capsys):
    clean_daily_sales(load_table(spark, small_dir, "daily_sales")).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(item_price,2690.0)" in plan
    assert "received_at" not in plan
