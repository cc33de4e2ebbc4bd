"""Writing features partitioned by month does not shuffle the wide feature rows."""

from __future__ import annotations

from panelforge.operators.features import build_feature_schema
from panelforge.plans import scoring_month
from panelforge.sources.inputs import InputPaths


def test_store_features_writes_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    # Synthetic feature rows: two months in each of three input partitions.
    feature_exprs = [
        f"{field.dataType.simpleString()}(id % 2) AS {field.name}"
        for field in build_feature_schema()
    ]
    df = spark.range(0, 12, 1, 3).selectExpr("id AS score_id", *feature_exprs)
    monkeypatch.setattr(scoring_month, "_features", lambda *_: df)
    scoring_month.store_features(InputPaths(awkward_dir).read(spark), str(tmp_path))
    assert len(list(tmp_path.glob("table/*/part-*"))) == 6
    assert (
        scoring_month.get_monthly_feature_table(spark, str(tmp_path)).read().count()
        == 12
    )
