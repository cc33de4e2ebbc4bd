"""Tests that drift metrics merged from per-partition summaries match direct aggregation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelforge.columns import MONTH
from panelforge.model.drift import compute_mean_shifts


def test_mean_shifts_match_per_feature_aggregates(spark, set_conf, monkeypatch):
    monkeypatch.delattr(F, "stddev_pop")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    df = spark.range(0, 1000, 1, 3).selectExpr(
        f"int(30 + id DIV 250) AS {MONTH}",
        "1e9 + id / 7 AS far",
        "nullif(id % 9, 0) AS code",
        "0.1D AS constant",
        "if(id = 5, double('nan'), id) AS spoilt",
    )
    actual = {row.feature: row for row in compute_mean_shifts(df).collect()}
    pdf = df.toPandas().fillna(-1)
    train = pdf[pdf[MONTH] < 33]
    valid = pdf[pdf[MONTH] == 33]
    for name in (MONTH, "far", "code"):
        means = train[name].mean(), valid[name].mean()
        assert actual[name][1:3] == pytest.approx(means, rel=1e-13)
        shift = (means[1] - means[0]) / train[name].std(ddof=0)
        assert actual[name][3:] == (None, pytest.approx(shift, rel=1e-7), None)
    assert actual["constant"].valid_shift is None and math.isnan(
        actual["spoilt"].valid_shift
    )
    assert compute_mean_shifts(df.where("false")).collect() == []
