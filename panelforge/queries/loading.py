"""Helpers for loading the panel or the feature table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.features import build_features
from panelforge.operators.panel import Panel, build_panel
from panelforge.sources.inputs import TABLE_NAMES, InputPaths
from panelforge.sources.tables import load_tables


def load_panel(
    spark: SparkSession, data_dir: str, *extra_inputs: str, **options
) -> Panel:
    """Load the sales and any extra inputs, such as ``"shops"``, and call ``build_panel``."""
    input_names = ("sales", *extra_inputs)
    tables = load_tables(spark, data_dir, *[TABLE_NAMES[name] for name in input_names])
    return build_panel(**dict(zip(input_names, tables)), **options)


def load_axes(
    spark: SparkSession, data_dir: str, *extra_inputs: str, **options
) -> Panel:
    """Load the panel with its scoring month, for features that need only the shop and item axes."""
    return load_panel(
        spark, data_dir, "score_pairs", *extra_inputs, store_cells=False, **options
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the five input tables in ``data_dir``."""
    return build_features(InputPaths(data_dir).read(spark))
