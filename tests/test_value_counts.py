"""Feature values are counted per column, without exploding to one row per value."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.model import bins
from panelforge.model.information import compute_bin_lower_bounds


def test_bins_use_exact_counts_without_exploding_rows(spark, monkeypatch):
    monkeypatch.delattr(F, "posexplode")
    monkeypatch.setattr(bins, "COUNTED_ROWS", 7)
    df = spark.range(0, 80, 1, 3).selectExpr(
        "nullif(id % 8, 0) AS a", "if(id < 9, -0D, 0D) AS b"
    )
    assert compute_bin_lower_bounds(df, ["a", "b"], 4) == {"a": [-1, 2, 4, 6], "b": [0]}
    assert bins.count_feature_values(df, ["b"]).collect() == [(0, 0.0, 80)]
