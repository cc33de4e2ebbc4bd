"""Tests that approximate queries stay within their documented error bounds of exact results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelforge.columns import SALES_NUMERIC_COLUMNS
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.sketches import approximate_grid
from panelforge.queries import profiling
from panelforge.sources.tables import load_table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    """Synthetic sales with cardinality above sketch capacity, a hot item and special floats."""
    rng, n = np.random.default_rng(5), 150_000
    edge_values = rng.choice([np.nan, math.inf, -math.inf, 0.0, -0.0], n)
    return pd.DataFrame(
        {
            "date_block_num": rng.choice([0, 1, 1, 33, 40], n).astype("int32"),
            "shop_id": rng.integers(12, 140, n),
            "item_id": np.where(rng.random(n) < 1 / 3, 7, rng.integers(0, 2**40, n)),
            "item_price": np.where(
                rng.random(n) < 0.03, edge_values, rng.random(n) * 3e3
            ),
            "item_cnt_day": rng.geometric(0.3, n).astype("float64"),
        }
    )


@pytest.fixture(scope="module")
def data_dir(sales, tmp_path_factory) -> str:
    table_path = tmp_path_factory.mktemp("estimates") / "daily_sales.parquet"
    table_path.mkdir()
    for part in range(4):
        sales[part::4].to_parquet(table_path / f"{part}.parquet", index=False)
    return str(table_path.parent)


def present(column: pd.Series) -> pd.Series:
    return column[np.isfinite(column)]


def test_quantiles_are_within_rank_error(spark, sales, data_dir):
    actual = profiling.approx_sales_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * 2 * 5
    for scope, name, pct, count, value in actual:
        scoped_sales = (
            sales if scope == "all" else sales[sales["date_block_num"] == int(scope)]
        )
        values = present(scoped_sales[name])
        assert count == len(values)
        assert (values == value).any()
        assert (values < value).sum() <= (pct / 100 + 0.001) * count + 1
        assert (values <= value).sum() >= (pct / 100 - 0.001) * count - 1


def test_distinct_counts_are_within_five_percent(spark, sales, data_dir):
    valid_sales = sales[
        sales["item_price"].between(0, 2690) & (sales["item_cnt_day"] <= 10)
    ]
    actual = sorted(profiling.approx_grid_size(spark, data_dir).collect())
    assert [row[0] for row in actual] == [0, 1, 33]
    for month, count, shops, items, pairs, cells in actual:
        month_sales = valid_sales[valid_sales["date_block_num"] == month]
        exact = [
            len(month_sales.groupby(key))
            for key in ("shop_id", "item_id", ["shop_id", "item_id"])
        ]
        assert (count, cells) == (len(month_sales), shops * items)
        assert [shops, items, pairs] == pytest.approx(exact, rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_distinct_counts(spark, data_dir):
    clean_df = clean_daily_sales(load_table(spark, data_dir, "daily_sales")).coalesce(1)
    duplicated_df = clean_df.union(clean_df).repartition(3)
    assert_same_rows(
        *[approximate_grid(df).drop("sales_rows") for df in (clean_df, duplicated_df)]
    )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, sales, data_dir
):
    actual = profiling.approx_frequent_values(spark, data_dir).collect()
    for name in SALES_NUMERIC_COLUMNS:
        counts = present(sales[name]).astype("float64").value_counts()
        n = counts.sum()
        estimates = {value: c for column, value, c in actual if column == name}
        assert set(counts[counts >= 0.01 * n].index) <= set(estimates)
        for value, estimate in estimates.items():
            assert counts[value] >= 0.005 * n
            assert abs(estimate - counts[value]) <= 0.001 * n


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_sales_quantiles,
        profiling.approx_grid_size,
        profiling.approx_frequent_values,
    ],
)
def test_empty_input_returns_no_estimates(spark, query, empty_dir):
    assert query(spark, empty_dir).collect() == []
