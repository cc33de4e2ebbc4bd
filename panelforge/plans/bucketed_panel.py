"""Store the historical panel bucketed by item, so lags can be recomputed without a shuffle.

All rows of an item share one bucket, so windows by shop and item or by item and month are local to
it. An item has at most one row per shop and month regardless of sales volume, which avoids skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from panelforge import limits
from panelforge.columns import CELL_KEY, ITEM, MONTH, ROW_KEY, SCORE_ID, SHOP, TARGET
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.grains import GRAINS
from panelforge.operators.joins import salted_join
from panelforge.operators.lags import add_calendar_lags
from panelforge.operators.panel import (
    HISTORY_SCORE_ID,
    Panel,
    build_panel,
    build_scoring_rows,
)
from panelforge.operators.target import add_target
from panelforge.sources import files
from panelforge.sources.bucketed import BucketedTable
from panelforge.sources.schemas import DOUBLE, INT, LONG, make_schema
from panelforge.sources.scratch import scratch_scope

PANEL_TABLE_NAME = "panel_by_item"
PANEL_SCHEMA = make_schema(**{MONTH: INT, SHOP: LONG, ITEM: LONG, TARGET: DOUBLE})
ITEM_MEAN_COLUMN = GRAINS["item"].column


def get_panel_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Return the bucketed panel table in ``folder``."""
    return BucketedTable(
        spark, files.join(folder, PANEL_TABLE_NAME), PANEL_SCHEMA, ITEM, (SHOP, MONTH)
    )


@scratch_scope()
def store_panel(
    sales: DataFrame,
    folder: str,
    config: Config = DEFAULT_CONFIG,
    buckets: int | None = None,
) -> BucketedTable:
    """Build the panel from raw sales and overwrite the table. Buckets are task-sized by default."""
    panel = build_panel(sales, config=config)
    table = get_panel_table(sales.sparkSession, folder)
    buckets = buckets or limits.task_count(table.spark, _count_panel_rows(panel))
    table.replace_all(add_target(panel).rows(), buckets)
    return table


def compute_lags_from_table(
    table: BucketedTable,
    score_pairs: DataFrame | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the stored rows and scoring pairs with lags of the target and of the item mean.

    A lag is null if the pair has no row in that month. Only the scoring pairs are shuffled: they
    are deduplicated, sent to their item's bucket, and then joined back to their score ids.
    """
    stored = table.read()
    result = _add_lags(stored, config).withColumn(
        SCORE_ID, lit(HISTORY_SCORE_ID).cast("long")
    )
    if score_pairs is not None:
        scoring_rows = build_scoring_rows(score_pairs, config)
        distinct_pairs = (
            scoring_rows.select(*CELL_KEY).distinct().withColumn(TARGET, lit(0.0))
        )
        month = col(MONTH)
        lag_source = stored.filter(
            month.isin([config.score_month - k for k in config.lags])
        )
        pair_lags = _add_lags(table.gather(lag_source, distinct_pairs), config).filter(
            month == config.score_month
        )
        result = result.unionByName(
            salted_join(scoring_rows, pair_lags, CELL_KEY, "inner")
        )
    return result.select(
        *ROW_KEY, *[name for name in result.columns if name not in ROW_KEY]
    )


def _add_lags(df: DataFrame, config: Config) -> DataFrame:
    with_item_mean = df.withColumn(
        ITEM_MEAN_COLUMN, avg(TARGET).over(Window.partitionBy(ITEM, MONTH))
    )
    lags_by_column = dict.fromkeys((TARGET, ITEM_MEAN_COLUMN), config.lags)
    return add_calendar_lags(with_item_mean, lags_by_column, by=[ITEM, SHOP]).drop(
        ITEM_MEAN_COLUMN
    )


def _count_panel_rows(panel: Panel) -> int:
    shop_counts, item_counts = (
        panel.totals[axis].groupBy(MONTH).agg(count(axis)) for axis in (SHOP, ITEM)
    )
    monthly_counts = shop_counts.join(item_counts, MONTH).toDF(MONTH, "shops", "items")
    return monthly_counts.agg(F.sum(col("shops") * col("items"))).first()[0] or 0
