"""Recency features: months since the first or last row or sale of a shop-item pair or an item."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from panelforge.columns import ITEM, MONTH, SCORE_ID, SHOP, TARGET
from panelforge.functions.month_sets import MonthSet, collect_months
from panelforge.operators.grid import ITEM_KEY
from panelforge.operators.monthly import is_history_month
from panelforge.operators.panel import (
    FIRST_SCORE_ID,
    Lookup,
    Panel,
    ordered_entity_window,
)

# Sentinel value used when there is no matching prior month.
NEVER_SOLD = -1


def months_since(prior_month: Column, month_col: str = MONTH) -> Column:
    """Return the months from ``prior_month`` to the row's month, or ``NEVER_SOLD`` if null."""
    return coalesce(col(month_col) - prior_month, lit(NEVER_SOLD))


def add_pair_last_sale_gap(panel: Panel) -> Panel:
    """Add ``item_shop_last_sale``: months since the pair's previous row, after its first sale.

    The previous row need not have sales. For a duplicate scoring pair, it is the pair's first
    occurrence in the scoring set. Use ``add_sale_recency`` to measure from actual sales.
    """
    pair_lookup = _build_pair_lookup(
        panel, first_sale=F.min(_sold_month(panel)), first_listing=F.min(FIRST_SCORE_ID)
    )
    is_duplicate = ~is_history_month(panel.config) & (
        col(SCORE_ID) > col("first_listing")
    )
    gap = when(is_duplicate, 0).otherwise(panel.earlier_rows().least())
    return panel.with_lookups(pair_lookup).with_features(
        {
            "item_shop_last_sale": when(col("first_sale") < col(MONTH), gap).otherwise(
                NEVER_SOLD
            )
        }
    )


def add_item_last_sale_gap(panel: Panel) -> Panel:
    """Add ``item_last_sale``: months since the item's previous panel month, after its first sale.

    Only the item's first row in each month gets the value: the row with the lowest shop id, or the
    lowest score id in the scoring month. All other rows get -1.
    """
    is_history = is_history_month(panel.config)
    prior_months = _prior_item_months_window()
    shop_totals = panel.totals[SHOP].filter(is_history)
    min_shop_ids = broadcast(
        shop_totals.groupBy(MONTH).agg(F.min(SHOP).alias("leader"))
    )
    has_sold = F.max(_sold_month(panel)).over(prior_months).isNotNull()
    item_axis = (
        panel.axes[ITEM]
        .withColumn(
            "item_gap", months_since(when(has_sold, F.max(MONTH).over(prior_months)))
        )
        .join(min_shop_ids, MONTH, "left")
        .withColumn("leader", coalesce("leader", FIRST_SCORE_ID))
    )
    is_first_row = when(is_history, col(SHOP)).otherwise(col(SCORE_ID)) == col("leader")
    return panel.with_axis(ITEM, item_axis).with_features(
        {"item_last_sale": when(is_first_row, col("item_gap")).otherwise(NEVER_SOLD)}
    )


def add_first_appearance_ages(panel: Panel) -> Panel:
    """Add the months since the first panel row of the pair and of the item, regardless of sales."""
    month = col(MONTH)
    first_month = F.min(when(month >= 0, month)).over(_prior_item_months_window())
    item_axis = panel.axes[ITEM].withColumn("item_age", month - first_month)
    return panel.with_axis(ITEM, item_axis).with_features(
        {
            "item_shop_first_sale": coalesce(panel.earlier_rows().greatest(), lit(0)),
            "item_first_sale": coalesce("item_age", lit(0)),
        }
    )


def add_sale_recency(panel: Panel) -> Panel:
    """Add the months since the last and first actual sale of the pair and of the item.

    Only strictly earlier months are used, to avoid target leakage.
    """
    history_months = range(panel.config.score_month)
    pair_lookup = _build_pair_lookup(
        panel, sold_months=collect_months(_sold_month(panel), history_months)
    )
    prior_sale_months = MonthSet.of("sold_months", history_months).below(col(MONTH))

    item_sale_month = _sold_month(panel)
    prior_months = _prior_item_months_window()
    item_recency = {
        "item_since_last": months_since(F.max(item_sale_month).over(prior_months)),
        "item_since_first": months_since(F.min(item_sale_month).over(prior_months)),
    }
    return (
        panel.with_lookups(pair_lookup)
        .with_axis(ITEM, panel.axes[ITEM].withColumns(item_recency))
        .with_features(
            {
                "pair_since_last": months_since(prior_sale_months.greatest()),
                "pair_since_first": months_since(prior_sale_months.least()),
                **{name: col(name) for name in item_recency},
            }
        )
    )


def _build_pair_lookup(panel: Panel, **aggregates: Column) -> Lookup:
    grouped = panel.grid.by_item(panel.cells).groupBy(*ITEM_KEY, SHOP)
    lookup_df = grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return panel.item_lookup(lookup_df, [SHOP], *aggregates)


def _prior_item_months_window() -> WindowSpec:
    return ordered_entity_window(ITEM).rowsBetween(Window.unboundedPreceding, -1)


def _sold_month(panel: Panel) -> Column:
    return when(is_history_month(panel.config) & (col(TARGET) > 0), col(MONTH))
