"""Monotonicity checks for columns across an ordered series of files.

Each task summarizes its *segments* of consecutive rows: their first and last value, and the number
of increases and decreases within them. Adjacent segments are then merged, first within range
partitions and then across them, so no single task has to process all the rows or all the files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    when,
)

from panelforge import limits
from panelforge.operators.distributions import COLUMN_NAME
from panelforge.sources.scratch import materialize
from panelforge.sources.tables import create_small_df

# A row's location: its file, its block (a file split that one task reads in order) and its position.
POSITION_COLUMNS = ["file", "block", "position"]

# The *_whole fields distinguish 64-bit integers that round to the same double.
SEGMENT_SCHEMA = f"""{COLUMN_NAME} string, file string, block long, position long, first double,
    first_whole long, last double, last_whole long, value_count long, rises long, falls long"""


def monotonicity(
    rows: DataFrame, columns: Sequence[str], file: str, position: str
) -> DataFrame:
    """Classify the monotonicity of numeric columns, ordered by file name and position.

    Returns one row per column with its value count, ``rises``, ``falls``, ``repeats`` and
    monotonicity label. Null and NaN are skipped, and comparisons cross file boundaries. Positions
    must be unique within a file.
    """
    block = floor(col(position) / limits.TASK_ROWS.of(rows.sparkSession))
    positioned_df = _select_with_position(
        rows, columns, [file, block, col(position).cast("long")]
    )
    return _summarize_monotonicity(
        positioned_df.repartition(*POSITION_COLUMNS[:2]).sortWithinPartitions(
            POSITION_COLUMNS
        ),
        columns,
    )


def monotonicity_in_file_order(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``monotonicity`` for a direct Parquet read, in file order, without shuffling rows."""
    position_exprs = [
        f"_metadata.{name}" for name in ("file_path", "file_block_start", "row_index")
    ]
    return _summarize_monotonicity(
        _select_with_position(rows, columns, position_exprs), columns
    )


def _select_with_position(
    rows: DataFrame, columns: Sequence[str], position_exprs: list
) -> DataFrame:
    return rows.select(*position_exprs, *columns).toDF(
        *POSITION_COLUMNS, *[f"value_{i}" for i in range(len(columns))]
    )


def _summarize_monotonicity(
    positioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    spark = positioned_df.sparkSession
    segments_df = materialize(_summarize_segments(positioned_df, columns), "stretches")
    num_partitions = limits.task_count(spark, segments_df.count())
    partitioned_df = segments_df.repartitionByRange(
        num_partitions, COLUMN_NAME, "start"
    )
    range_segments_df = _merge_segments(
        partitioned_df.withColumn("range", spark_partition_id()), [COLUMN_NAME, "range"]
    )

    value_count = col("value_count")
    rises = col("rises")
    falls = col("falls")
    repeats = greatest(value_count - 1, lit(0)) - rises - falls
    label = (
        when(value_count < 2, None)
        .when(rises + falls == 0, "constant")
        .when(falls + repeats == 0, "strictly_increasing")
        .when(rises + repeats == 0, "strictly_decreasing")
        .when(falls == 0, "increasing")
        .when(rises == 0, "decreasing")
        .otherwise("none")
    )
    return (
        create_small_df(spark, [(name,) for name in columns], f"{COLUMN_NAME} string")
        .join(_merge_segments(range_segments_df, [COLUMN_NAME]), COLUMN_NAME, "left")
        .fillna(0)
        .select(
            COLUMN_NAME,
            value_count,
            rises,
            falls,
            repeats.alias("repeats"),
            label.alias("monotonicity"),
        )
    )


def _summarize_segments(positioned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize rows already sorted within each block, avoiding a window's shuffle and sort."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundary_masks = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in POSITION_COLUMNS[:2]
            ]
            segment_ids = np.cumsum(np.append(0, pc.or_(*boundary_masks)))
            for name, column in zip(columns, batch.columns[len(POSITION_COLUMNS) :]):
                rows = np.flatnonzero(pc.invert(column.is_null(nan_is_null=True)))
                if len(rows):
                    yield summarize_column(
                        name,
                        column.take(rows).to_numpy(),
                        rows,
                        segment_ids[rows],
                        batch,
                    )

    def summarize_column(name, values, rows, segment_ids, batch) -> pa.RecordBatch:
        first_idx = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        last_idx = np.append(first_idx[1:], len(values)) - 1
        int_values = (
            values.astype(np.int64) if values.dtype.kind == "i" else np.zeros_like(rows)
        )
        summary = {COLUMN_NAME: pa.repeat(name, len(first_idx))}
        summary |= {
            field: batch[field].take(rows[first_idx]) for field in POSITION_COLUMNS
        }
        for endpoint, indices in (("first", first_idx), ("last", last_idx)):
            summary |= {
                endpoint: values[indices].astype(float),
                f"{endpoint}_whole": int_values[indices],
            }
        summary["value_count"] = last_idx - first_idx + 1
        for direction, compare in (("rises", np.greater), ("falls", np.less)):
            cumulative_counts = np.cumsum(
                np.append(0, compare(values[1:], values[:-1]))
            )
            summary[direction] = (
                cumulative_counts[last_idx] - cumulative_counts[first_idx]
            )
        return pa.record_batch(summary)

    endpoint_exprs = [
        f"struct({endpoint} AS value, {endpoint}_whole AS whole) AS {endpoint}"
        for endpoint in ("first", "last")
    ]
    return positioned_df.mapInArrow(summarize_batches, SEGMENT_SCHEMA).selectExpr(
        COLUMN_NAME,
        f"struct({', '.join(POSITION_COLUMNS)}) AS start",
        *endpoint_exprs,
        "value_count",
        "rises",
        "falls",
    )


def _merge_segments(segments_df: DataFrame, by: list[str]) -> DataFrame:
    """Merge each group's segments into one, including the changes at segment boundaries."""
    first_value = col("first")
    previous_value = col("before")
    return (
        segments_df.withColumn(
            "before", lag("last").over(Window.partitionBy(by).orderBy("start"))
        )
        .groupBy(by)
        .agg(
            F.min("start").alias("start"),
            min_by("first", "start").alias("first"),
            max_by("last", "start").alias("last"),
            F.sum("value_count").alias("value_count"),
            (F.sum("rises") + count_if(first_value > previous_value)).alias("rises"),
            (F.sum("falls") + count_if(first_value < previous_value)).alias("falls"),
        )
    )
