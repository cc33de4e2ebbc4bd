"""Add the target (monthly sales per shop-item pair) and its lags to the panel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    when,
)

from panelforge.columns import MONTH, SHOP, TARGET
from panelforge.operators.grid import ITEM_KEY
from panelforge.operators.lags import lag_column_name
from panelforge.operators.panel import Panel


def add_target(panel: Panel) -> Panel:
    """Add the target, which is 0 for rows without sales and for the entire scoring month."""
    sales_lookup = panel.item_lookup(
        panel.grid.by_item(panel.sold_cells()), [SHOP, MONTH], TARGET
    )
    return panel.with_lookups(sales_lookup).with_features(
        {TARGET: coalesce(TARGET, lit(0.0))}
    )


def add_target_with_lags(panel: Panel, lags: Iterable[int] | None = None) -> Panel:
    """Add the target and its lags: 0 if the lagged row has no sales, null if it does not exist.

    Each pair's sales are collected into a map keyed by month, so all lags share a single join.
    """
    sales_by_month = map_from_entries(collect_list(struct(MONTH, TARGET))).alias(
        "pair_sales"
    )
    pair_sales = (
        panel.grid.by_item(panel.sold_cells())
        .groupBy(*ITEM_KEY, SHOP)
        .agg(sales_by_month)
    )

    def target_at_lag(lag: int) -> Column:
        return coalesce(col("pair_sales")[col(MONTH) - lag], lit(0.0))

    available_lags = panel.earlier_rows()
    lag_features = {
        lag_column_name(TARGET, k): when(available_lags.contains(k), target_at_lag(k))
        for k in lags or panel.config.lags
    }
    panel = panel.with_lookups(panel.item_lookup(pair_sales, [SHOP], "pair_sales"))
    return panel.with_features({TARGET: target_at_lag(0), **lag_features})
