"""End-to-end tests of the model queries on edge-case sales with varying item popularity."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest
from panelforge.columns import ITEM, SHOP, TARGET
from panelforge.queries import models
from tests.sample_data import (
    SHOP_IDS,
    make_edge_case_tables,
    make_sales_row,
    write_data_folder,
)

# Mean monthly units sold per shop.
POPULARITY_BY_ITEM = {100 + index: (0.3, 2.0, 6.0)[index % 3] for index in range(15)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(2)
    tables = make_edge_case_tables()
    for item, mean in POPULARITY_BY_ITEM.items():
        tables["score_pairs"].append((10_000 + item, 2, item))
        tables["daily_sales"] += [
            make_sales_row(month, shop, item, 9.9, float(min(rng.poisson(mean), 10)))
            for month in range(34)
            for shop in SHOP_IDS
        ]
    return write_data_folder(tmp_path_factory.mktemp("popular"), tables)


@pytest.fixture(scope="module", autouse=True)
def one_table_and_fit(spark, data_dir):
    """Share the feature table and cache model fits across queries, as training is deterministic."""
    features = models._stored_features(spark, data_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "_stored_features", lambda *_: features)
        patch.setattr(
            models, "fit_with_early_stopping", cache(models.fit_with_early_stopping)
        )
        yield


def test_segment_errors_match_validation_predictions(spark, data_dir):
    predictions = models.validation_predictions(spark, data_dir).toPandas()
    squared_errors = (predictions[TARGET] - predictions["prediction"]) ** 2
    segments = models.validation_errors_by_segment(spark, data_dir).toPandas()
    totals = (
        (segments["row_count"] * segments["rmse"] ** 2)
        .groupby(segments["segment_kind"])
        .sum()
    )
    assert list(totals) == pytest.approx([squared_errors.sum()] * 4)


def test_forecasts_preserve_score_pairs_and_correlate_with_popularity(spark, data_dir):
    forecasts = models.forecast_score_pairs(spark, data_dir).toPandas()
    pairs = pd.read_parquet(f"{data_dir}/score_pairs.parquet")
    assert (
        len(forecasts)
        == len(forecasts.merge(pairs, on=["id", SHOP, ITEM]))
        == len(pairs)
    )
    assert forecasts["forecast"].corr(forecasts[ITEM].map(POPULARITY_BY_ITEM)) > 0.9
