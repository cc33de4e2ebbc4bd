"""Queries for recency features: months since the first or last panel appearance or sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.recency import (
    add_first_appearance_ages,
    add_item_last_sale_gap,
    add_pair_last_sale_gap,
    add_sale_recency,
)
from panelforge.queries.loading import load_axes, load_panel
from panelforge.queries.shared_sql import PANEL_CTE, ROW_KEY


def pair_last_sale_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since each shop-item pair's previous row, or -1 if it has no prior sale."""
    return add_pair_last_sale_gap(load_panel(spark, data_dir, "score_pairs")).rows()


PAIR_LAST_SALE_GAP_SQL = f"""
WITH {PANEL_CTE}
SELECT {ROW_KEY},
       if(max(item_cnt_month) OVER earlier > 0,
          date_block_num - max(date_block_num) OVER earlier, -1) AS item_shop_last_sale
FROM panel p
WINDOW earlier AS (PARTITION BY shop_id, item_id ORDER BY date_block_num, score_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def item_last_sale_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since each item's previous panel month, or -1 if it has no prior sale.

    Only the item's first row in each month gets the gap; its other rows get -1.
    """
    return add_item_last_sale_gap(load_axes(spark, data_dir)).rows()


ITEM_LAST_SALE_GAP_SQL = f"""
WITH {PANEL_CTE}
SELECT {ROW_KEY},
       if(max(item_cnt_month) OVER earlier > 0
          AND max(date_block_num) OVER earlier < date_block_num,
          date_block_num - max(date_block_num) OVER earlier, -1) AS item_last_sale
FROM panel p
WINDOW earlier AS (PARTITION BY item_id ORDER BY date_block_num, score_id, shop_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def first_appearance_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since each row's shop-item pair and item first appeared in the panel."""
    return add_first_appearance_ages(load_axes(spark, data_dir)).rows()


FIRST_APPEARANCE_AGES_SQL = f"""
WITH {PANEL_CTE}
SELECT {ROW_KEY},
       date_block_num - min(date_block_num) OVER (PARTITION BY shop_id, item_id)
           AS item_shop_first_sale,
       date_block_num - min(date_block_num) OVER (PARTITION BY item_id) AS item_first_sale
FROM panel p
"""


def true_sale_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since the last and first actual sale of each shop-item pair and item."""
    return add_sale_recency(load_panel(spark, data_dir, "score_pairs")).rows()


TRUE_SALE_RECENCY_SQL = f"""
WITH {PANEL_CTE}
SELECT {ROW_KEY},
       coalesce(date_block_num - max(sold_in) OVER pair, -1) AS pair_since_last,
       coalesce(date_block_num - min(sold_in) OVER pair, -1) AS pair_since_first,
       coalesce(date_block_num - max(sold_in) OVER item, -1) AS item_since_last,
       coalesce(date_block_num - min(sold_in) OVER item, -1) AS item_since_first
FROM (SELECT *, if(item_cnt_month > 0, date_block_num, NULL) AS sold_in FROM panel) p
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       item AS (PARTITION BY item_id ORDER BY date_block_num
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
