"""Assign each panel row its position in the panel's canonical sort order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from panelforge.columns import ITEM, MONTH, SCORE_ID, SHOP
from panelforge.operators.ordering import add_row_numbers
from panelforge.operators.panel import Panel

POSITION = "row_position"


def add_row_positions(panel: Panel) -> Panel:
    """Add a zero-based row index: history by month, shop and item, then scoring rows by id.

    Each month is a full cross join of its shops and items, so the index is computed from the shop
    and item ranks without sorting the panel rows.
    """
    prior_months = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    month_start = coalesce(F.sum(col(SHOP) * col(ITEM)).over(prior_months), lit(0))
    in_panel = col(MONTH).between(0, panel.config.score_month)
    shop_counts, item_counts = (
        panel.totals[entity]
        .filter(in_panel)
        .groupBy(MONTH)
        .agg(count("*").alias(entity))
        for entity in (SHOP, ITEM)
    )
    month_offsets = shop_counts.join(item_counts, MONTH).select(
        MONTH, col(ITEM).alias("month_items"), month_start.alias("month_start")
    )
    ranked_shops = add_row_numbers(panel.axes[SHOP], "shop_rank", [SHOP], by=[MONTH])
    ranked_items = add_row_numbers(panel.axes[ITEM], "item_rank", [ITEM], by=[MONTH])
    panel = panel.with_axis(
        SHOP, ranked_shops.join(broadcast(month_offsets), MONTH, "left")
    )
    panel = panel.with_axis(ITEM, panel.grid.by_item(ranked_items))

    index_in_month = col("shop_rank") * col("month_items") + col("item_rank")
    if panel.score_rows is not None:
        panel = replace(
            panel,
            score_rows=add_row_numbers(panel.score_rows, "score_rank", [SCORE_ID]),
        )
        index_in_month = coalesce("score_rank", index_in_month)
    return panel.with_features({POSITION: col("month_start") + index_in_month})
