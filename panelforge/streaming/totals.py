"""Streaming jobs that incrementally update monthly sales, price deltas and sale recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    size,
)

from panelforge.columns import (
    CELL_KEY,
    ITEM,
    MONTH,
    NET_UNITS,
    PRICE_SUM,
    SALES_ROWS,
    SHOP,
    TARGET,
    UNITS,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import relative_delta
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.monthly import (
    PRICE_MEASURES,
    is_history_month,
    compute_monthly_totals,
    target_from_net_units,
)
from panelforge.operators.recency import NEVER_SOLD
from panelforge.sources import files
from panelforge.sources.runs import RunTable
from panelforge.sources.schemas import DOUBLE, INT, LONG, make_schema
from panelforge.streaming.feed import TABLE, drain_idempotently

MONTHLY_SALES_SCHEMA = make_schema(
    date_block_num=INT,
    shop_id=LONG,
    item_id=LONG,
    sales_rows=LONG,
    net_units=DOUBLE,
    item_cnt_month=DOUBLE,
)
PRICE_SUMS_SCHEMA = make_schema(
    item_id=LONG, date_block_num=INT, sales_rows=LONG, price_sum=DOUBLE
)
PAIR_MONTHS_SCHEMA = make_schema(
    shop_id=LONG,
    item_id=LONG,
    sold_months=INT,
    first_sold_month=INT,
    last_sold_month=INT,
    batch_id=LONG,
)


def keep_monthly_sales(
    sales: DataFrame, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain the row count, net units and clipped target per month, shop and item.

    Each batch writes partial sums for only the keys it contains, whatever their month. All state
    lives in the output table, so nothing accumulates in executor memory.
    """
    measures = (SALES_ROWS, NET_UNITS)
    target = target_from_net_units(col(NET_UNITS), config)

    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        totals = partial_sums.groupBy(*CELL_KEY).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        return totals.withColumn(TARGET, target)

    table = RunTable(
        sales.sparkSession,
        files.join(folder, TABLE),
        MONTHLY_SALES_SCHEMA,
        merge_partial_sums,
    )

    def append_batch(batch: DataFrame, batch_id: int) -> bool:
        return table.append(
            batch_id, compute_monthly_totals(batch, measures).withColumn(TARGET, target)
        )

    drain_idempotently(clean_daily_sales(sales, config), folder, append_batch)
    return table.read()


def keep_price_deltas(
    sales: DataFrame, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain each item's latest-month and overall mean prices and their relative difference.

    Each batch appends partial sums per item and month, from which both means are derived.
    """

    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        return partial_sums.groupBy(ITEM, MONTH).agg(
            *[F.sum(name).alias(name) for name in PRICE_MEASURES]
        )

    table = RunTable(
        sales.sparkSession,
        files.join(folder, TABLE),
        PRICE_SUMS_SCHEMA,
        merge_partial_sums,
    )

    def append_batch(batch: DataFrame, batch_id: int) -> bool:
        return table.append(
            batch_id, compute_monthly_totals(batch, PRICE_MEASURES, [ITEM])
        )

    drain_idempotently(clean_daily_sales(sales, config), folder, append_batch)
    latest_price = max_by(col(PRICE_SUM) / col(SALES_ROWS), MONTH)
    overall_price = F.sum(PRICE_SUM) / F.sum(SALES_ROWS)
    by_item = table.read().groupBy(ITEM)
    return by_item.agg(
        F.max(MONTH).alias("latest_month"),
        latest_price.alias("latest_price"),
        overall_price.alias("overall_price"),
        relative_delta(latest_price, overall_price, config.trend_tolerance).alias(
            "price_delta"
        ),
    )


def keep_pair_recency(
    sales: DataFrame, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain the first and last month in which each shop sold each item.

    A late-arriving return can cancel any month's sales, so the streaming state holds each pair's
    net units for every history month in a fixed-size row. Each batch appends new versions of only
    the pairs it updates.
    """
    months = range(config.score_month)
    sold_months_sql = ", ".join(
        f"if(sum(if({MONTH} = {m}, {UNITS}, 0)) > 0, {m}, NULL)" for m in months
    )
    pairs = (
        clean_daily_sales(sales, config)
        .filter(is_history_month(config))
        .groupBy(SHOP, ITEM)
        .agg(expr(f"array({sold_months_sql})").alias("sold"))
    )

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "batch_id").alias(name)
            for name in PAIR_MONTHS_SCHEMA.names[2:]
        ]
        return versions.groupBy(SHOP, ITEM).agg(*latest_values)

    table = RunTable(
        sales.sparkSession,
        files.join(folder, TABLE),
        PAIR_MONTHS_SCHEMA,
        get_latest_versions,
    )

    def append_batch(updated_pairs: DataFrame, batch_id: int) -> bool:
        recency_columns = {
            "sold_months": size(array_compact("sold")),
            "first_sold_month": array_min("sold"),
            "last_sold_month": array_max("sold"),
            "batch_id": lit(batch_id).cast("long"),
        }
        return table.append(batch_id, updated_pairs.withColumns(recency_columns))

    drain_idempotently(pairs, folder, append_batch, mode="update")
    months_since_sale = coalesce(
        config.score_month - col("last_sold_month"), lit(NEVER_SOLD)
    )
    return (
        table.read()
        .drop("batch_id")
        .withColumn("months_since_last_sale", months_since_sale)
    )
