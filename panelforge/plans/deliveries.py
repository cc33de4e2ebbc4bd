"""Incrementally merge sales deliveries into a stored monthly panel without reloading old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from panelforge.columns import CELL_KEY, ITEM, MONTH, NET_UNITS, SHOP, TARGET
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.monthly import (
    UNIT_MEASURES,
    is_history_month,
    compute_monthly_totals,
    target_from_net_units,
)
from panelforge.operators.panel import build_panel_from_totals
from panelforge.sources.partitioned import PartitionedTable
from panelforge.sources.schemas import DOUBLE, INT, LONG, STRING, make_schema
from panelforge.sources.scratch import scratch_scope

CHANGE_KIND = "change_kind"
DELIVERY_ID = "delivery_id"

# ``net_units`` is the unclipped sum, so later sales can be added to it; it is null without sales.
# ``change_kind`` records how the row was affected by the last delivery that rewrote its month.
PANEL_SCHEMA = make_schema(
    date_block_num=INT,
    shop_id=LONG,
    item_id=LONG,
    item_cnt_month=DOUBLE,
    net_units=DOUBLE,
    change_kind=STRING,
    delivery_id=STRING,
)


def get_panel_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the panel table at ``path``, partitioned by month."""
    return PartitionedTable(spark, path, PANEL_SCHEMA, MONTH)


@scratch_scope()
def store_panel(sales: DataFrame, path: str, config: Config = DEFAULT_CONFIG) -> None:
    """Build the panel from ``sales``, overwriting any existing table and its delivery log."""
    monthly_units = _aggregate_monthly_units(sales, config)
    panel_df = _rebuild_months(monthly_units.filter(lit(False)), monthly_units, config)
    null_delivery_id = lit(None).cast(STRING)
    get_panel_table(sales.sparkSession, path).replace_all(
        panel_df.withColumn(DELIVERY_ID, null_delivery_id)
    )


@scratch_scope()
def merge_delivery(
    sales: DataFrame, delivery_id: str, path: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Merge raw sales into the stored panel and return the panel with each row's change kind.

    Only the month partitions present in the delivery are read and rewritten. The merge is
    idempotent: an already merged ``delivery_id`` is a no-op, and an interrupted run can be retried.
    """

    def merge_partitions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return _rebuild_months(stored, incoming, config).withColumn(
            DELIVERY_ID, lit(delivery_id)
        )

    table = get_panel_table(sales.sparkSession, path)
    table.merge(delivery_id, _aggregate_monthly_units(sales, config), merge_partitions)
    change_kind = when(col(DELIVERY_ID) == delivery_id, col(CHANGE_KIND)).otherwise(
        "unchanged"
    )
    return table.read().select(*CELL_KEY, TARGET, change_kind.alias(CHANGE_KIND))


def _aggregate_monthly_units(sales: DataFrame, config: Config) -> DataFrame:
    return compute_monthly_totals(
        clean_daily_sales(sales, config).filter(is_history_month(config)), UNIT_MEASURES
    )


def _rebuild_months(
    stored: DataFrame, incoming: DataFrame, config: Config
) -> DataFrame:
    """Rebuild entire months from cells with sales, as late-arriving rows can add shops or items."""
    previous_totals = stored.dropna(subset=NET_UNITS).selectExpr(
        *CELL_KEY, NET_UNITS, f"{NET_UNITS} AS before"
    )
    merged_totals = (
        previous_totals.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(F.sum(NET_UNITS).alias(NET_UNITS), F.sum("before").alias("before"))
    )
    panel = build_panel_from_totals(merged_totals, config=config)
    for entity in (SHOP, ITEM):
        axis = panel.axes[entity].withColumn(f"new_{entity}", isnull("before"))
        panel = panel.with_axis(entity, axis)
    units_lookup = panel.item_lookup(
        panel.grid.by_item(panel.cells), [SHOP, MONTH], NET_UNITS, "before"
    )

    target = target_from_net_units(col(NET_UNITS), config)
    change_kind = (
        when(col(f"new_{SHOP}") | col(f"new_{ITEM}"), "inserted")
        .when(target != target_from_net_units(col("before"), config), "updated")
        .otherwise("unchanged")
    )
    features = {TARGET: target, NET_UNITS: col(NET_UNITS), CHANGE_KIND: change_kind}
    return panel.with_lookups(units_lookup).with_features(features).rows()
