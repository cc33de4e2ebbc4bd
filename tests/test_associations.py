"""Tests for Kendall's tau, Cramér's V and monotonicity against brute-force and pandas results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelforge import limits
from panelforge.functions.inversions import count_weighted_inversions
from panelforge.operators import concordance, monotonicity
from panelforge.operators.concordance import kendall_tau
from panelforge.operators.contingency import JointCounts, categorical_associations
from panelforge.sources.scratch import materialize
from panelforge.sources.tables import create_small_df
from tests.comparing import executed_plan

CELLS_SCHEMA = "pair int, x double, x_whole long, y double, y_whole long, rows long"


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame that the operators materialize."""
    plans = []

    def materialize_spy(df, purpose):
        plans.append(executed_plan(df))
        return materialize(df, purpose)

    for module in (concordance, monotonicity):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def brute_force_kendall_tau(points: list[tuple]) -> tuple:
    points = [
        point
        for point in points
        if all(v is not None and math.isfinite(v) for v in point)
    ]
    i, j = np.triu_indices(len(points), 1)
    x, y = (np.array([point[axis] for point in points]) for axis in (0, 1))
    x_sign = np.sign(x[i] - x[j])
    y_sign = np.sign(y[i] - y[j])
    denominator = math.sqrt(np.count_nonzero(x_sign) * np.count_nonzero(y_sign))
    tau = pytest.approx((x_sign * y_sign).sum() / denominator) if denominator else None
    return (
        len(points),
        *[
            int(mask.sum())
            for mask in (
                x_sign * y_sign > 0,
                x_sign * y_sign < 0,
                x_sign == 0,
                y_sign == 0,
            )
        ],
        tau,
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 10**12))))
def test_weighted_inversions_match_brute_force(cells):
    expected = sum(
        v * w for n, (a, v) in enumerate(cells) for b, w in cells[n:] if a > b
    )
    assert (
        count_weighted_inversions(*np.array(cells, np.int64).reshape(-1, 2).T)
        == expected
    )


def test_kendall_tau_matches_brute_force_with_ties_and_nulls(
    spark, either_size, stored_plans
):
    rng, size = np.random.default_rng(1), 700
    samples = rng.normal(size=size)
    edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, -2.0]
    columns = {
        "spread double": samples.tolist(),
        "hot double": np.where(
            rng.random(size) < 0.4, 1, rng.normal(-samples).round(1)
        ).tolist(),
        "odd double": [
            edge_values[n] for n in rng.integers(len(edge_values), size=size)
        ],
        "large long": (2**60 + rng.integers(5, size=size)).tolist(),
        "constant int": [7] * size,
        "absent int": [None] * size,
    }
    df = create_small_df(spark, list(zip(*columns.values())), ", ".join(columns))
    values = dict(zip(df.columns, columns.values()))
    actual = kendall_tau(JointCounts.of(df, df.columns)).collect()
    assert len(actual) == 15
    for a, b, *stats in actual:
        assert tuple(stats) == brute_force_kendall_tau(
            list(zip(values[a], values[b]))
        ), (a, b)
    assert stored_plans and not any(
        "Join" in plan or "Cartesian" in plan for plan in stored_plans
    )


def test_kendall_tau_and_cramers_v_are_exact_for_trillions_of_rows(spark):
    scale = 10**12
    cells = [
        (0, x, 0, y, 0, scale * (1 + 2 * (x == y)))
        for x in (0.0, 1.0)
        for y in (0.0, 1.0)
    ]
    counts = JointCounts(create_small_df(spark, cells, CELLS_SCHEMA), {0: ("a", "b")})
    ties = 4 * scale * (4 * scale - 1)
    assert kendall_tau(counts).first()[2:] == (
        8 * scale,
        9 * scale**2,
        scale**2,
        ties,
        ties,
        0.5,
    )
    stats = categorical_associations(counts).first()[2:]
    assert stats == pytest.approx((8 * scale, 2, 2, 2 * scale, 0.5, 0.5), rel=1e-11)


def test_cramers_v_matches_dense_contingency_table(spark, either_size):
    rng = np.random.default_rng(2)
    a = np.where(rng.random(900) < 0.35, 0, rng.integers(60, size=900))
    b = (a + rng.integers(3, size=900)) % 9
    pdf = pd.DataFrame({"a": a, "renumbered": 2**60 - a, "b": b})
    actual_df = categorical_associations(
        JointCounts.of(spark.createDataFrame(pdf), list(pdf))
    )
    for row in actual_df.collect():
        observed = pd.crosstab(pdf[row.column_a], pdf[row.column_b]).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 900
        chi_square, (r, k) = (
            (observed - expected) ** 2 / expected
        ).sum(), observed.shape
        corrected_phi2 = chi_square / 900 - (r - 1) * (k - 1) / 899
        corrected_v = math.sqrt(
            corrected_phi2 / min(n - (n - 1) ** 2 / 899 - 1 for n in (r, k))
        )
        cramers_v = math.sqrt(chi_square / 900 / (min(r, k) - 1))
        assert row[2:] == pytest.approx(
            (900, r, k, chi_square, cramers_v, corrected_v), rel=1e-11
        )
    assert actual_df.count() == 3


def test_cramers_v_of_independent_constant_and_unique_columns(spark):
    df = spark.range(21).selectExpr("id % 3 AS a", "id % 7 AS b", "1 AS constant", "id")
    actual_df = categorical_associations(JointCounts.of(df, df.columns)).where(
        "column_a = 'a'"
    )
    assert {row.column_b: row[5:] for row in actual_df.collect()} == {
        "b": pytest.approx((0, 0, 0), abs=1e-14),
        "constant": (0, None, None),
        "id": (pytest.approx(42), pytest.approx(1), None),
    }


def make_ordering_test_table() -> pd.DataFrame:
    """Build columns named after their expected monotonicity or the edge case they cover."""
    rng, n = np.random.default_rng(3), np.arange(3000)
    return pd.DataFrame(
        {
            "strictly_increasing": 2**60 + n,
            "strictly_decreasing": np.where(n % 3 == 0, np.nan, -n),
            "increasing": (n // 700).astype("int32"),
            "decreasing": pd.Series(-(n // 2000), dtype="Int64").mask(
                (n > 400) & (n < 2500)
            ),
            "constant": np.where(n % 2, 0.0, -0.0),
            "none": rng.integers(4, size=len(n)),
            "file": n % 1000,
            "position": np.where(n == 5, 1.0, np.nan),
            "block": np.full(len(n), np.nan),
        }
    )


def assert_ordering_matches(pdf: pd.DataFrame, actual_df) -> None:
    label_overrides = {"file": "none", "position": None, "block": None}
    expected = []
    for name in pdf:
        diffs = np.diff(pdf[name].dropna().to_numpy())
        counts = (
            pdf[name].count(),
            (diffs > 0).sum(),
            (diffs < 0).sum(),
            (diffs == 0).sum(),
        )
        expected.append((name, *counts, label_overrides.get(name, name)))
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize("split_bytes", [4000, 2**27])
def test_parquet_monotonicity_is_independent_of_split_size(
    spark, tmp_path, set_conf, stored_plans, split_bytes
):
    pdf = make_ordering_test_table()
    for index, name in enumerate("Zab"):
        pdf[1000 * index :][:1000].to_parquet(
            tmp_path / f"{name}.parquet", row_group_size=90
        )
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.minPartitionNum", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    df = spark.read.parquet(str(tmp_path))
    assert_ordering_matches(pdf, monotonicity.monotonicity_in_file_order(df, list(pdf)))
    assert "Exchange" not in stored_plans[0]


def test_monotonicity_by_file_and_line_is_independent_of_row_order(spark, set_conf):
    pdf = make_ordering_test_table()
    lines = pdf.assign(name=np.repeat(["Z", "ａ", "😀"], 1000), line=3 * pdf["file"])
    set_conf(limits.TASK_ROWS.key, 200)
    df = spark.createDataFrame(pa.table(lines.sample(frac=1, random_state=1)))
    assert_ordering_matches(
        pdf, monotonicity.monotonicity(df, list(pdf), "name", "line")
    )
