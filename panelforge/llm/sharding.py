"""Uniform random shuffle into exactly sized shards, using a communication matrix.

Rows move from *sources* to *targets*, which are consecutive segments of the shards. Under a uniform
random permutation, the row counts from each source to each target follow a multivariate
hypergeometric distribution. The shuffle samples that matrix, permutes each source, routes its rows
according to the sampled counts, and permutes each target. This avoids a global sort, and no task
has to hold a whole shard.

A source is permuted by hash-partitioning its rows into *parts* of bounded size and ordering each
part by a random sort key, ``draw``. The rows a part sends to one target then form a contiguous rank
range. Range boundaries are computed from the keys alone, so each row can look up its target with a
broadcast join and its text is shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lag,
    lit,
    row_number,
    struct,
    xxhash64,
)

from panelforge.llm.arrays import column_to_numpy, lengths_to_offsets
from panelforge.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from panelforge.llm.tasks import repartition_by_group, hash_group_id, map_batches, store
from panelforge.operators.joins import fits_broadcast
from panelforge.sources.tables import check_safe_to_overwrite

# Number of matrix rows. If it scaled with the input like the number of columns, the number of
# rank ranges per part would grow too, until each range held a single row.
SOURCES = 64


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    group_rows: int = 65_536,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous index within the shard, to each row.

    Shard row counts differ by at most one; with too few rows, the last shards are empty. The result
    depends only on the keys and arguments, not on the cluster or input partitioning. Each part or
    target holds up to about ``group_rows`` rows; the default suits texts of a few kilobytes. The keys
    are scanned three times before the full rows are read, so persist ``df`` if it is costly to compute.

    Other columns pass through unchanged, except that existing ``shard`` and ``slot`` columns are
    overwritten. Rows with duplicate or null keys each get their own slot, but the assignment among
    them is nondeterministic, so add a tie-breaking column to ``key``.
    """
    if min(shards, group_rows) < 1:
        raise ValueError("There must be at least one shard, and groups must have rows")
    n_parts = SOURCES * max(1, math.ceil(df.count() / (SOURCES * group_rows)))
    source_hash = xxhash64(lit(seed), lit("source"), *key).alias("lot")
    keyed_df = df.select(
        *alias_passthrough_columns(df),
        hash_group_id(n_parts, lit(seed), *key).alias("part"),
        struct(source_hash, struct(*key).alias("key")).alias("draw"),
    )
    part_sizes = np.zeros((SOURCES, n_parts // SOURCES), np.int64)
    part_counts = keyed_df.groupBy("part").count().toArrow()
    part_sizes.flat[column_to_numpy(part_counts["part"])] = column_to_numpy(
        part_counts["count"]
    )

    n_rows = int(part_sizes.sum())
    targets_per_shard = math.ceil(n_parts / shards)
    shard_sizes = n_rows // shards + (np.arange(shards) < n_rows % shards)
    target_sizes = np.diff(
        shard_sizes[:, None] * np.arange(targets_per_shard + 1) // targets_per_shard
    ).ravel()
    matrix = sample_communication_matrix(
        df.sparkSession, part_sizes.sum(axis=1), target_sizes, seed
    )
    assigned_df = _assign_targets(keyed_df, _build_rank_ranges(matrix, part_sizes))

    index_in_range = (
        row_number().over(Window.partitionBy("target", "part").orderBy("draw")) - 1
    )
    shuffled_df = repartition_by_group(assigned_df, "target").withColumn(
        "rank", col("first") + index_in_range
    )
    target_hash = xxhash64(lit(seed), lit("target"), "part", "rank")
    index_in_target = (
        row_number().over(
            Window.partitionBy("target").orderBy(target_hash, "part", "rank")
        )
        - 1
    )
    shard = expr(f"target div {targets_per_shard}").cast("int")
    shard_size = lit(n_rows // shards) + (shard < n_rows % shards).cast("long")
    target_offset = call_function(
        "div", shard_size * (col("target") % targets_per_shard), lit(targets_per_shard)
    )
    return shuffled_df.select(
        *restore_passthrough_columns(
            df, shard=shard, slot=target_offset + index_in_target
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet, partitioned by ``shard`` with each file sorted by ``slot``."""
    check_safe_to_overwrite(sharded_df.sparkSession, path, "shard=*")
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(str(path), mode="overwrite", partitionBy=["shard"])


def sample_communication_matrix(
    spark: SparkSession, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> DataFrame:
    """Sample a matrix with the given marginals, as ``targets`` and ``counts`` per ``source``.

    Each source samples from the remaining target capacity, so rows are generated one at a time.
    """

    def sample_rows(_):
        rng = np.random.default_rng(seed % 2**64)
        remaining = target_sizes
        for source, size in enumerate(source_sizes):
            counts = draw_without_replacement(rng, remaining, size)
            remaining = remaining - counts
            targets = np.flatnonzero(counts)
            yield {
                "source": [source],
                "targets": [targets.tolist()],
                "counts": [counts[targets]],
            }

    schema = "source int, targets array<int>, counts array<long>"
    return map_batches(spark.range(1, numPartitions=1), sample_rows, schema)


def draw_without_replacement(
    rng: np.random.Generator, population: np.ndarray, size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even from more than 10^9 items.

    Items are selected by Bernoulli sampling, and any surplus or shortfall is corrected the same way
    until the size is exact. Each step treats all items equally, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _build_rank_ranges(matrix: DataFrame, part_sizes: np.ndarray) -> DataFrame:
    """Return the inclusive rank range, ``first`` to ``last``, each ``part`` sends to a ``target``."""

    def split_into_ranges(batch):
        for row, source in enumerate(column_to_numpy(batch["source"])):
            targets, counts = (
                column_to_numpy(batch[name][row].values)
                for name in ("targets", "counts")
            )
            target_starts = lengths_to_offsets(counts)
            part_starts = lengths_to_offsets(part_sizes[source])
            boundaries = np.union1d(target_starts, part_starts)
            part_idx = np.searchsorted(part_starts, boundaries[:-1], "right") - 1
            yield {
                "part": source * part_sizes.shape[1] + part_idx,
                "target": targets[
                    np.searchsorted(target_starts, boundaries[:-1], "right") - 1
                ],
                "first": boundaries[:-1] - part_starts[part_idx] + 1,
                "last": boundaries[1:] - part_starts[part_idx],
            }

    return map_batches(
        repartition_by_group(matrix, "source"),
        split_into_ranges,
        "part int, target int, first int, last int",
    )


def _assign_targets(keyed_df: DataFrame, rank_ranges: DataFrame) -> DataFrame:
    """Add each row's ``target`` and the ``first`` rank of its range, by broadcast join if possible.

    Falls back to ranking the full rows, at the cost of an extra shuffle, if the ranges are too large
    to broadcast or a range boundary falls between rows with the same sort hash.
    """
    assigned_keys = _assign_targets_by_shuffle(
        keyed_df.select("part", "draw"), rank_ranges
    )
    hash_bounds = F.min("draw.lot").alias("low"), F.max("draw.lot").alias("high")
    hash_ranges = store(
        assigned_keys.groupBy("part", "target", "first").agg(*hash_bounds), "spans"
    )
    overlaps_previous = lag("high").over(
        Window.partitionBy("part").orderBy("first")
    ) == col("low")
    if (
        fits_broadcast(hash_ranges)
        and hash_ranges.select(overlaps_previous.alias("touches"))
        .filter("touches")
        .isEmpty()
    ):
        in_range = col("draw.lot").between(col("low"), col("high"))
        assigned_df = keyed_df.join(broadcast(hash_ranges), "part").filter(in_range)
    else:
        assigned_df = _assign_targets_by_shuffle(keyed_df, rank_ranges)
    return assigned_df.select(*keyed_df.columns, "target", "first")


def _assign_targets_by_shuffle(
    keyed_df: DataFrame, rank_ranges: DataFrame
) -> DataFrame:
    return (
        repartition_by_group(keyed_df, "part")
        .withColumn(
            "rank", row_number().over(Window.partitionBy("part").orderBy("draw"))
        )
        .join(repartition_by_group(rank_ranges, "part").hint("merge"), "part")
        .filter(col("rank").between(col("first"), col("last")))
    )
