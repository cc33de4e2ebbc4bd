"""Trend features: recent deviation of item price or shop revenue from its historical mean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, when

from panelforge.columns import (
    ITEM,
    MONTH,
    PRICE_SUM,
    REVENUE_SUM,
    SALES_ROWS,
    SHOP,
    TURNOVER,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import relative_delta, snap_sum_to_zero
from panelforge.operators.monthly import (
    PRICE_MEASURES,
    REVENUE_MEASURES,
    compute_monthly_totals,
)
from panelforge.operators.panel import Panel, entity_window, ordered_entity_window


@dataclass(frozen=True)
class Trend:
    """A metric tracked per entity as a mean over sales rows, not weighted by units sold."""

    name: str
    entity: str
    measures: tuple[str, ...]
    total: str
    magnitude: str
    mean_column: str

    def monthly_mean(self) -> Column:
        """Return the mean for a single row of monthly totals."""
        return col(self.total) / col(SALES_ROWS)

    def mean_over(self, window: WindowSpec) -> Column:
        """Return the mean over all sales rows in the window, not the mean of monthly means."""
        total = snap_sum_to_zero(
            F.sum(self.total).over(window), F.sum(self.magnitude).over(window)
        )
        return total / F.sum(SALES_ROWS).over(window)

    def delta_against(self, window: WindowSpec, config: Config) -> Column:
        """Return the relative difference between the monthly mean and the mean over the window."""
        return relative_delta(
            self.monthly_mean(), self.mean_over(window), config.trend_tolerance
        )


PRICE_TREND = Trend(
    "price", ITEM, PRICE_MEASURES, PRICE_SUM, PRICE_SUM, "item_avg_item_price"
)
REVENUE_TREND = Trend(
    "revenue", SHOP, REVENUE_MEASURES, REVENUE_SUM, TURNOVER, "shop_avg_revenue"
)


def compute_monthly_deltas(
    clean_sales: DataFrame, trend: Trend, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each entity's monthly mean, its all-time mean, and their relative difference."""
    all_months = Window.partitionBy(trend.entity)
    return compute_monthly_totals(clean_sales, trend.measures, [trend.entity]).select(
        MONTH,
        trend.entity,
        trend.monthly_mean().alias(f"date_{trend.mean_column}"),
        trend.mean_over(all_months).alias(trend.mean_column),
        trend.delta_against(all_months, config).alias(f"{trend.name}_delta"),
    )


def add_trend(panel: Panel, trend: Trend) -> Panel:
    """Add ``delta_<name>_lag``: the latest non-zero monthly delta in the lookback window.

    The lookback stops and returns 0 at the first month in which the pair has no row. The baseline
    covers all history, so this feature leaks future data; ``add_past_trend`` does not.
    """
    delta_col = f"{trend.name}_change"
    delta_lag_col = f"{trend.name}_change_lag"
    delta = trend.delta_against(entity_window(trend.entity), panel.config)
    lookback_window = ordered_entity_window(trend.entity).rangeBetween(
        -panel.config.trend_months, -1
    )
    month = col(MONTH)
    is_nonzero = col(delta_col) != 0
    axis = (
        panel.axes[trend.entity]
        .withColumn(delta_col, delta)
        .withColumns(
            {
                delta_col: last(
                    when(is_nonzero, col(delta_col)), ignorenulls=True
                ).over(lookback_window),
                delta_lag_col: month
                - F.max(when(is_nonzero, month)).over(lookback_window),
            }
        )
    )
    first_missing_lag = (~panel.earlier_rows()).least()
    latest_delta = when(first_missing_lag <= col(delta_lag_col), None).otherwise(
        col(delta_col)
    )
    return panel.with_axis(trend.entity, axis).with_features(
        {f"delta_{trend.name}_lag": coalesce(latest_delta, lit(0.0))}
    )


def add_past_trend(panel: Panel, trend: Trend) -> Panel:
    """Add ``past_<name>_trend``, which uses only prior months and skips months without sales.

    It compares the entity's latest prior month with the mean over all its prior months, and is 0
    if there is no such month in the lookback window.
    """
    trend_col = f"past_{trend.name}_trend"
    expanding_window = ordered_entity_window(trend.entity).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookback_window = ordered_entity_window(trend.entity).rangeBetween(
        -panel.config.trend_months, -1
    )
    axis = (
        panel.axes[trend.entity]
        .withColumn(trend_col, trend.delta_against(expanding_window, panel.config))
        .withColumn(
            trend_col, coalesce(last(trend_col).over(lookback_window), lit(0.0))
        )
    )
    return panel.with_axis(trend.entity, axis).with_features(
        {trend_col: col(trend_col)}
    )
