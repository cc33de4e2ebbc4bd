"""Build the feature table: the panel with its target, codes, lagged means, trends and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from panelforge.columns import (
    CATEGORY,
    CITY,
    ITEM,
    MONTH,
    SCORE_ID,
    SHOP,
    SUBTYPE,
    TARGET,
    TYPE,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.means import add_mean_lags, mean_lag_columns
from panelforge.operators.monthly import ALL_MEASURES
from panelforge.operators.panel import build_panel
from panelforge.operators.recency import (
    add_first_appearance_ages,
    add_item_last_sale_gap,
    add_pair_last_sale_gap,
)
from panelforge.operators.target import add_target
from panelforge.operators.trends import PRICE_TREND, REVENUE_TREND, add_trend
from panelforge.sources.inputs import Inputs
from panelforge.sources.schemas import DOUBLE, INT, LONG, make_schema

TREND_COLUMNS = ("delta_price_lag", "delta_revenue_lag")
RECENCY_COLUMNS = (
    "item_shop_last_sale",
    "item_last_sale",
    "item_shop_first_sale",
    "item_first_sale",
)


def build_feature_schema(config: Config = DEFAULT_CONFIG) -> StructType:
    """Return the feature table's schema, which has 33 columns with the default lags."""
    return make_schema(
        **{MONTH: INT, SHOP: LONG, ITEM: LONG, TARGET: DOUBLE},
        **{CITY: INT, CATEGORY: LONG, TYPE: INT, SUBTYPE: INT},
        **dict.fromkeys([*mean_lag_columns(config), *TREND_COLUMNS], DOUBLE),
        **dict.fromkeys(RECENCY_COLUMNS, INT),
    )


def build_feature_panel(inputs: Inputs, config: Config = DEFAULT_CONFIG) -> Panel:
    """Build the panel from all five inputs, with every measure that the features need."""
    return build_panel(
        inputs.sales,
        inputs.score_pairs,
        inputs.shops,
        inputs.items,
        inputs.categories,
        measures=ALL_MEASURES,
        config=config,
    )


def build_feature_rows(panel: Panel) -> DataFrame:
    """Build the feature table's rows, with ``score_id`` as the first column.

    Warm-up months are used to compute features but are not returned. Missing lagged means are
    filled with 0, so only the four code features can be null. A filter on the month is pushed down
    below the row expansion.
    """
    config = panel.config
    panel = add_mean_lags(add_target(panel))
    panel = add_trend(add_trend(panel, PRICE_TREND), REVENUE_TREND)
    panel = add_first_appearance_ages(
        add_item_last_sale_gap(add_pair_last_sale_gap(panel))
    )
    zero = lit(0.0)
    filled_means = {
        name: coalesce(panel.features[name], zero) for name in mean_lag_columns(config)
    }
    features_df = (
        panel.with_features(filled_means)
        .rows()
        .filter(col(MONTH) >= config.warmup_months)
    )
    return features_df.select(SCORE_ID, *build_feature_schema(config).names)


def build_features(inputs: Inputs, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Build the feature table from the five raw inputs."""
    return build_feature_rows(build_feature_panel(inputs, config))
