"""Approximate nearest neighbour search by inner product, for any number of queries.

Vectors are partitioned by descending norm into *segments* of bounded size, and each segment is
searched with ``collision_counting``. Segments are processed in *waves* of increasing size. After
each wave, a query's k-th best score becomes its score threshold (``floor``) for the next. The
threshold sets the search window width, prunes vectors whose norm is too small to reach it, and
keeps the number of matches per query and wave roughly constant. Within a wave, query groups are
cogrouped with strips of segments into tiles of bounded size, so neither side is broadcast or
collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    conv,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    log2,
    nullif,
    pmod,
    rint,
    row_number,
    sequence,
    xxhash64,
)

from panelforge import limits
from panelforge.llm.arrays import column_to_numpy, pack_rows, unpack_rows
from panelforge.llm.collision_counting import (
    LshConfig,
    Matches,
    IndexSegment,
    Vectors,
    top_k_matches,
)
from panelforge.llm.tasks import (
    hash_group_id,
    repartition_and_group,
    map_batches,
    map_cogroups,
    store,
    stored_result,
)
from panelforge.operators.joins import lookup_join
from panelforge.sources.tables import create_small_df

# Memory budget for one tile, applied separately to its indexed vectors and its queries.
TILE_BYTES = limits.Limit("spark.panelforge.tileBytes", 64 * 1024 * 1024)

# The total number of segments searched grows by this factor with each wave.
WAVE_GROWTH = 16

# Vectors are only approximately sorted: they are bucketed into this many bands per doubling of norm.
BANDS_PER_OCTAVE = 8

VECTORS_SCHEMA = "id long, dimensions int, norm double, vector binary"
MATCHES_SCHEMA = "id long, variant long, vec_id long, score double"

# Uniquely identifies a query, even when different vectors share an id.
QUERY_KEY = ["id", "variant"]


@stored_result
def find_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    hashing: LshConfig = LshConfig(),
    segment_rows: int = 4096,
) -> DataFrame:
    """Return the approximate top-k vectors by inner product for each query.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. The result has one
    row per neighbour, with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact
    inner product in double precision. Ties are broken by the smaller id. With ``skip_own``, vectors
    with the query's own id are excluded. Each query gets k rows, or all candidates if there are
    fewer than k. The result is deterministic and independent of the cluster and the file layout.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows
    count once; different vectors that share an id count separately, and are ranked separately as
    queries. The result is empty if either input is empty.
    """
    if k < 1 or segment_rows < 1:
        raise ValueError("Expected at least one neighbour, and segments with rows")
    index = _assign_segments(
        _limit_exact_duplicates(_select_valid_vectors(embeddings), k + 1), segment_rows
    )
    queries = (
        _select_valid_vectors(queries)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )
    queries = store(queries, "queries")
    search = partial(_search_tile, hashing=hashing, k=k, skip_own=skip_own)
    rank = row_number().over(
        Window.partitionBy(*QUERY_KEY).orderBy(desc("score"), "vec_id")
    )

    top_k = create_small_df(embeddings.sparkSession, [], f"{MATCHES_SCHEMA}, rank int")
    query_bytes = queries.agg(_estimate_total_bytes()).first()[0]
    wave_aggs = [
        F.min("segment"),
        F.max("segment"),
        F.max("norm"),
        _estimate_total_bytes(),
    ]
    for wave, min_segment, max_segment, max_norm, wave_bytes in sorted(
        index.groupBy("wave").agg(*wave_aggs).collect()
    ):
        thresholds = top_k.filter(col("rank") == k).select(
            *QUERY_KEY, col("score").alias("floor")
        )
        active_queries = queries.join(
            thresholds.hint("merge"), QUERY_KEY, "left"
        ).fillna(-math.inf, "floor")
        active_queries = active_queries.filter(
            col("floor") <= col("norm") * max_norm * (1 + 1e-9)
        )
        segments = index.filter(col("wave") == wave)
        tiles = _group_by_tile(
            segments,
            max_segment - min_segment + 1,
            wave_bytes,
            active_queries,
            query_bytes,
        )
        candidates = top_k.drop("rank").union(
            map_cogroups(*tiles, search, MATCHES_SCHEMA)
        )
        top_k = store(
            candidates.withColumn("rank", rank).filter(col("rank") <= k), "neighbours"
        )
    return top_k.select(col("id").alias("query_id"), "rank", "vec_id", "score")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours (e.g. from ``LshConfig(recall=1)``) a search found."""
    pairs = approximate.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    hits = exact.join(pairs, ["query_id", "vec_id"], "left").fillna(0, "hit")
    return hits.agg(avg("hit")).first()[0]


def _estimate_total_bytes() -> Column:
    return coalesce(F.sum(8 * col("dimensions").cast("long") + 64), lit(0))


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop invalid embeddings and convert the rest to ``VECTORS_SCHEMA``."""

    def convert_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        lengths = column_to_numpy(batch["vector"].value_lengths())
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            values = column_to_numpy(rows["vector"].flatten()).reshape(-1, length)
            max_abs = np.abs(values).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            values = values[is_valid]
            max_abs = max_abs[is_valid]
            yield {
                "id": rows["id"].filter(is_valid),
                "dimensions": np.full(len(values), length),
                "norm": max_abs * np.linalg.norm(values / max_abs[:, None], axis=1),
                "vector": pack_rows(values),
            }

    rows = embeddings.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) vector"
    )
    return map_batches(
        rows.filter("id IS NOT NULL AND size(vector) > 0"),
        convert_batch,
        VECTORS_SCHEMA,
    )


def _limit_exact_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep only the ``max_copies`` smallest ids in each group of identical vectors.

    Identical vectors tie for every query, so the rest are redundant. Spark also applies this limit
    before the shuffle, so a large group of duplicates does not cause skew.
    """
    duplicate_rank = dense_rank().over(
        Window.partitionBy("norm", "vector").orderBy("id")
    )
    limited = vectors.withColumn("place", duplicate_rank).filter(
        col("place") <= max_copies
    )
    return store(limited.drop("place").distinct(), "vectors")


def _assign_segments(vectors: DataFrame, segment_rows: int) -> DataFrame:
    """Add ``segment`` and ``wave`` columns, assigning identical vectors to the same segment.

    Cumulative counts per norm band avoid a global sort.
    """
    band_key = ["dimensions", "band"]
    banded = vectors.withColumn(
        "band", rint(-BANDS_PER_OCTAVE * log2("norm")).cast("int")
    )
    band_offset = F.sum("count").over(
        Window.partitionBy("dimensions").orderBy("band")
    ) - col("count")
    bands = store(
        banded.groupBy(*band_key).count().withColumn("before", band_offset), "bands"
    )
    segment = expr(f"(before + pmod(xxhash64(vector), count)) div {segment_rows}")
    wave = F.length(conv(nullif("segment", lit(0)).cast("string"), 10, WAVE_GROWTH))
    segmented = lookup_join(banded, bands, band_key).select(
        *vectors.columns, segment.alias("segment")
    )
    return segmented.withColumn("wave", coalesce(wave, lit(0)))


def _group_by_tile(
    segments: DataFrame,
    num_segments: int,
    wave_bytes: int,
    queries: DataFrame,
    query_bytes: int,
):
    """Group both sides by tile, using the fewest tiles that fit in memory and use all cores."""
    spark = segments.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_bytes = TILE_BYTES.of(spark)
    num_strips = min(num_segments, max(num_cores, math.ceil(wave_bytes / max_bytes)))
    num_groups = max(
        math.ceil(num_cores / num_strips), math.ceil(query_bytes / max_bytes)
    )

    def replicate_to_tiles(
        rows: DataFrame, first_tile: Column, num_copies: int, step: int
    ):
        tile = explode(
            sequence(first_tile, first_tile + (num_copies - 1) * step, lit(step))
        )
        return repartition_and_group(rows.withColumn("tile", tile), "tile")

    strip = pmod(col("segment") + col("dimensions"), lit(num_strips)).cast("int")
    group = hash_group_id(num_groups, *QUERY_KEY)
    return replicate_to_tiles(
        segments, strip * num_groups, num_groups, 1
    ), replicate_to_tiles(queries, group, num_strips, num_groups)


def _search_tile(
    rows: pa.RecordBatch,
    queries: pa.RecordBatch,
    hashing: LshConfig,
    k: int,
    skip_own: bool,
) -> Iterator[dict]:
    """Search the tile's segments one at a time and yield the top-k matches for each query."""
    for dimensions in np.intersect1d(
        column_to_numpy(rows["dimensions"]), column_to_numpy(queries["dimensions"])
    ):
        index_rows, query_rows = (
            s.filter(column_to_numpy(s["dimensions"]) == dimensions)
            for s in (rows, queries)
        )
        vectors = _unpack_vectors(index_rows)
        query_vectors = _unpack_vectors(query_rows)
        segment_ids = column_to_numpy(index_rows["segment"])
        order = column_to_numpy(
            pc.sort_indices(index_rows, [("id", "ascending"), ("vector", "ascending")])
        )
        hash_family, top_k = hashing.family(dimensions), Matches()
        for segment_id in np.unique(segment_ids):
            segment = IndexSegment(
                vectors.take(order[segment_ids[order] == segment_id]), hash_family
            )
            matches = segment.search(
                query_vectors, column_to_numpy(query_rows["floor"]), k, skip_own
            )
            top_k, _ = top_k_matches([top_k, matches], k)
        keys = {name: query_rows[name].take(top_k.query) for name in QUERY_KEY}
        yield {**keys, "vec_id": top_k.vec_id, "score": top_k.score}


def _unpack_vectors(rows: pa.RecordBatch) -> Vectors:
    values = unpack_rows(rows["vector"], np.float64)
    return Vectors(column_to_numpy(rows["id"]), values, column_to_numpy(rows["norm"]))
