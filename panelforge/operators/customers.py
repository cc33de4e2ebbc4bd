"""Customer-month panel with lag and recency features, for repurchase models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    map_from_entries,
    nullif,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.month_sets import MonthSet, collect_lags
from panelforge.operators.lags import lag_column_name
from panelforge.operators.recency import months_since

MONTH_INDEX = "month_index"
ORDER_COUNT = "order_count"


def build_customer_months(
    orders: DataFrame,
    customer_col: str,
    timestamp_col: str,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Build one row per customer and active month, starting at the customer's first order.

    A month is active if any customer ordered in it. Each row has the month's order count, that
    count at the configured lags (null if the lagged row does not exist), and the months since the
    previous and the first order. Orders are aggregated by month first, so a window holds at most
    one row per month. Months without orders are filled in last, with no additional shuffle.
    """
    month = col(MONTH_INDEX)
    dated_orders = orders.dropna(subset=[customer_col, timestamp_col]).select(
        customer_col,
        (year(timestamp_col) * 12 + F.month(timestamp_col) - 1).alias(MONTH_INDEX),
    )
    lags = range(1, max(config.lags) + 1)
    calendar = broadcast(_build_month_calendar(dated_orders, lags))

    customer_window = Window.partitionBy(customer_col).orderBy(MONTH_INDEX)
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monthly_counts = collect_list(struct(MONTH_INDEX, "count")).over(unbounded_window)
    order_months = (
        dated_orders.groupBy(customer_col, MONTH_INDEX)
        .count()
        .join(calendar, MONTH_INDEX)
        .select(
            customer_col,
            month.alias("order_month"),
            F.lag(month).over(customer_window).alias("previous_order_month"),
            F.min(month).over(unbounded_window).alias("first_order_month"),
            map_from_entries(monthly_counts).alias("counts"),
            "position",
            coalesce(lead("position").over(customer_window) - 1, "last_position").alias(
                "until"
            ),
        )
    )
    positions_until_next_order = explode(sequence("position", "until"))
    customer_months = order_months.withColumn(
        "position", positions_until_next_order
    ).join(calendar, "position")

    def order_count_at_lag(lag: int):
        return coalesce(col("counts")[month - lag], lit(0))

    tenure = month - col("first_order_month")
    active_lags = MonthSet.of("active_lags", lags)
    last_order_month = coalesce(nullif("order_month", month), "previous_order_month")
    return customer_months.select(
        customer_col,
        MONTH_INDEX,
        order_count_at_lag(0).alias(ORDER_COUNT),
        *[
            when(active_lags.contains(k) & (tenure >= k), order_count_at_lag(k)).alias(
                lag_column_name(ORDER_COUNT, k)
            )
            for k in config.lags
        ],
        months_since(last_order_month, MONTH_INDEX).alias("months_since_last_order"),
        tenure.alias("months_since_first_order"),
    )


def _build_month_calendar(dated_orders: DataFrame, lags: range) -> DataFrame:
    """Number the active months. The result has at most twelve rows a year at any order volume."""
    month_window = Window.orderBy(MONTH_INDEX)
    return (
        dated_orders.select(MONTH_INDEX)
        .distinct()
        .select(
            MONTH_INDEX,
            row_number().over(month_window).alias("position"),
            count("*").over(Window.partitionBy()).cast("int").alias("last_position"),
            collect_lags(col(MONTH_INDEX), lit(True), month_window, lags).alias(
                "active_lags"
            ),
        )
    )
