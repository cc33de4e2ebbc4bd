"""Tests for mutual information feature selection against pandas, using synthetic features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelforge.columns import MONTH, TARGET
from panelforge.model.information import compute_bin_lower_bounds, rank_by_information


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), np.arange(6000)
    strong = rng.random(len(n))
    weak = rng.integers(3, size=len(n))
    return pd.DataFrame(
        {
            MONTH: 29 + n % 6,
            "shop_id": rng.integers(40, size=len(n)),
            "item_id": n,
            TARGET: (8 * strong).round() + weak / 2 + rng.integers(2, size=len(n)),
            "strong": strong,
            "strong_again": 100 * strong,
            "weak": pd.Series(weak, dtype="Int64").mask(weak == 1),
            "constant": 0.5,
            "rare": (n > 20).astype(float),
        }
    )


def compute_mutual_information(a: pd.Series, b: pd.Series) -> float:
    joint = pd.crosstab(a, b, normalize=True).to_numpy()
    ratio = joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log(ratio[joint > 0])).sum()


def test_binning_ignores_floating_point_error(spark):
    df = spark.createDataFrame(
        pa.table({"a": [0.3, 0.1 + 0.2, 0.300000002, None, -1.0, 7.0]})
    )
    assert compute_bin_lower_bounds(df, ["a"], 6) == {
        "a": [-1.0, 0.3, 0.300000002, 7.0]
    }
    assert compute_bin_lower_bounds(df, ["a"], 2) == {"a": [-1.0, 0.300000002]}


def test_ranking_handles_empty_input_and_single_feature(spark):
    df = spark.range(8).selectExpr("id % 2 AS a", f"id / 3 AS {TARGET}")
    assert rank_by_information(df.where("id < 0"), ["a"]) == []
    assert rank_by_information(df, ["a"]) == [("a", 1, pytest.approx(np.log(2)), 0)]
