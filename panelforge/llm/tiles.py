"""A skew-resistant many-to-many join that spreads a hot key's rows and pairs across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelforge import limits
from panelforge.llm.tasks import shuffle_partitions, store
from panelforge.operators.joins import make_lookup_join

# Target rows per side in one tile. A tile compares roughly the square of this many pairs.
TILE_ROWS = limits.Limit("spark.panelforge.tileRows", 8192)

LEFT, RIGHT = "_left_slice", "_right_slice"


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that share only the join key columns, salting skewed keys.

    A key with more than ``TILE_ROWS`` rows on one side is split into slices on that side by row
    hash, and each pair of left and right slices is joined as a separate tile. A filter on the result
    is pushed into the join. Both inputs are evaluated twice, so materialize expensive ones first.
    """
    spark = left.sparkSession
    tagged_keys = left.select(*on, lit(LEFT).alias("_side")).union(
        right.select(*on, lit(RIGHT))
    )
    slice_counts = [
        ceil(count_if(col("_side") == side) / TILE_ROWS.of(spark)).alias(f"{side}s")
        for side in (LEFT, RIGHT)
    ]
    is_skewed = col(f"{LEFT}s") * col(f"{RIGHT}s") > 1
    skewed_keys = store(
        tagged_keys.groupBy(*on).agg(*slice_counts).filter(is_skewed), "common-keys"
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(on))
    add_slice_counts = make_lookup_join(skewed_keys, on)

    def assign_tiles(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_slices, num_other_slices = (
            coalesce(f"{side}s", lit(1)) for side in (salt_col, other_salt_col)
        )
        tiled_df = add_slice_counts(df).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_slices).alias(salt_col),
            explode(sequence(lit(0), num_other_slices - 1)).alias(other_salt_col),
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        return tiled_df.repartition(shuffle_partitions(spark), *on, LEFT, RIGHT)

    right_tiles = assign_tiles(right, RIGHT, LEFT).hint("merge")
    return (
        assign_tiles(left, LEFT, RIGHT)
        .join(right_tiles, [*on, LEFT, RIGHT])
        .drop(LEFT, RIGHT)
    )
