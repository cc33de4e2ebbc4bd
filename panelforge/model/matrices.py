"""Build labelled feature vectors and time-based splits from the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from panelforge.columns import CELL_KEY, MONTH, SCORE_ID, TARGET
from panelforge.config import DEFAULT_CONFIG, Config

# Sentinel for null codes. Valid codes start at 0, so a single tree split isolates these rows.
MISSING_CODE = -1


class Splits(NamedTuple):
    """Train (earlier months), validation (last month of history) and test (scoring month) sets."""

    train: DataFrame
    valid: DataFrame
    test: DataFrame


def split_by_month(df: DataFrame, config: Config = DEFAULT_CONFIG) -> Splits:
    """Split by time, so the model is always evaluated on a month after its training data."""
    month = col(MONTH)
    return Splits(
        df.filter(month < config.valid_month),
        df.filter(month == config.valid_month),
        df.filter(month == config.score_month),
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return all columns except the target and score ID. Month, IDs and codes count as numeric."""
    return [name for name in df.columns if name not in (TARGET, SCORE_ID)]


def cast_to_doubles(names: Sequence[str]) -> list[Column]:
    """Cast the named columns to double, replacing nulls with ``MISSING_CODE``."""
    return [
        expr(f"coalesce(double(`{name}`), {MISSING_CODE}) AS `{name}`")
        for name in names
    ]


def feature_array(names: Sequence[str]) -> Column:
    """Combine the named columns into a single array of doubles."""
    return array(*cast_to_doubles(names))


def split_name_expr(config: Config = DEFAULT_CONFIG) -> Column:
    """Return an expression that assigns each row to the train, valid or test split."""
    month = col(MONTH)
    split = when(month < config.valid_month, "train").when(
        month == config.valid_month, "valid"
    )
    return split.otherwise("test").alias("split_name")


def build_labelled_dataset(df: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Return all splits in one DataFrame, with a null label for the scoring month's dummy target."""
    return df.select(
        split_name_expr(config),
        *CELL_KEY,
        when(col(MONTH) < config.score_month, col(TARGET)).alias("label"),
        feature_array(get_feature_names(df)).alias("features"),
    )
