"""Calendar-based lags for time series with missing periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, collect_list, get, struct

from panelforge.columns import MONTH


def lag_column_name(column: str, lag: int) -> str:
    """Return the column name for ``column`` at the given lag."""
    return f"{column}_lag_{lag}"


def add_calendar_lags(
    df: DataFrame,
    lags: Mapping[str, Sequence[int]],
    by: Sequence[str],
    period: str = MONTH,
) -> DataFrame:
    """Add ``<column>_lag_<k>``: the same series' value exactly k periods earlier, or null.

    ``lags`` maps each column to its lags. The earlier row is looked up by period, because ``lag``
    offsets by rows and would return an older period when one is missing. A series has one row per
    period, so the calendar bounds the size of the collected arrays. All lags share one window.
    """
    ordered_window = Window.partitionBy(*by).orderBy(period)
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected_df = df.withColumns(
        {
            "_periods": collect_list(period).over(series_window),
            "_values": collect_list(struct(*lags)).over(series_window),
        }
    )
    row_by_lag = {
        k: get("_values", array_position("_periods", col(period) - k).cast("int") - 1)
        for k in set().union(*lags.values())
    }
    lag_columns = {
        lag_column_name(name, k): row_by_lag[k][name]
        for name in lags
        for k in lags[name]
    }
    return collected_df.withColumns(lag_columns).drop("_periods", "_values")
