"""Feature drift in the validation and scoring months relative to the training data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.model.matrices import (
    cast_to_doubles,
    get_feature_names,
    split_name_expr,
)
from panelforge.session import batches_by_rows
from panelforge.sources.scratch import materialize

PARTIAL_STATS_SCHEMA = """split_name string, feature string,
    n double, total double, squares double, least double, most double"""


def compute_mean_shifts(df: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Compute feature means per split, and the valid/test shifts in training standard deviations.

    The scoring rows come from a supplied list rather than the month's sales, so they can differ from
    every training month. The shift is null for a feature that is constant in training.
    """
    n = col("n")
    total = col("total")
    window = Window.partitionBy("split_name", "feature")
    mean_deviation = total / n - F.sum(total).over(window) / F.sum(n).over(window)
    stddev = sqrt(F.sum(col("squares") + n * col("distance") ** 2) / F.sum(n))

    def get_stat(split: str, statistic: str) -> Column:
        return F.max(when(col("split_name") == split, col(statistic)))

    def compute_shift(split: str) -> Column:
        return (get_stat(split, "mean") - get_stat("train", "mean")) / get_stat(
            "train", "spread"
        )

    return (
        _compute_partial_stats(df, get_feature_names(df), config)
        .withColumn("distance", mean_deviation)
        .groupBy("split_name", "feature")
        .agg(
            (F.sum(total) / F.sum(n)).alias("mean"),
            when(F.min("least") < F.max("most"), stddev).alias("spread"),
        )
        .groupBy("feature")
        .agg(
            *[
                get_stat(split, "mean").alias(f"{split}_mean")
                for split in ("train", "valid", "test")
            ],
            *[
                compute_shift(split).alias(f"{split}_shift")
                for split in ("valid", "test")
            ],
        )
    )


def _compute_partial_stats(
    df: DataFrame, features: Sequence[str], config: Config
) -> DataFrame:
    """Compute partial statistics (``PARTIAL_STATS_SCHEMA``) per partition, split and feature.

    ``squares`` is the sum of squared deviations from the partition's own mean. Arrow is used because
    four SQL aggregates per feature would exceed Spark's code generation limit.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats_by_split = {}
        for batch in batches:
            splits = batch.column(0).dictionary_encode()
            values = np.stack([column.to_numpy() for column in batch.columns[1:]])
            for code, split in enumerate(splits.dictionary.to_pylist()):
                mask = splits.indices.to_numpy() == code
                split_values = values if mask.all() else values.compress(mask, axis=1)
                n, total, sum_squares, mins, maxs = stats_by_split.get(
                    split, (0.0, 0.0, 0.0, np.nan, -np.inf)
                )
                batch_n = split_values.shape[1]
                batch_total = split_values.sum(1)
                if n:
                    sum_squares += (batch_total / batch_n - total / n) ** 2 * (
                        n * batch_n / (n + batch_n)
                    )
                sum_squares += np.square(
                    split_values - (batch_total / batch_n)[:, None]
                ).sum(1)
                # Match Spark SQL ordering, where NaN is greater than any number.
                mins = np.fmin(mins, np.fmin.reduce(split_values, 1))
                maxs = np.maximum(maxs, split_values.max(1))
                stats_by_split[split] = (
                    n + batch_n,
                    total + batch_total,
                    sum_squares,
                    mins,
                    maxs,
                )
        for split, (n, *feature_stats) in stats_by_split.items():
            columns = [
                [split] * len(features),
                list(features),
                np.full(len(features), n),
                *feature_stats,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in PARTIAL_STATS_SCHEMA.split(",")]
            )

    numeric_df = df.select(split_name_expr(config), *cast_to_doubles(features))
    with batches_by_rows(df.sparkSession):
        return materialize(
            numeric_df.mapInArrow(summarize_partition, PARTIAL_STATS_SCHEMA),
            "summaries",
        )
