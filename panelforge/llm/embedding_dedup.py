"""An exact cosine similarity self-join using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least t are within squared distance 2 - 2t. A random
rotation balances the coordinates, which are then split into blocks; in at least one block, such a
pair is within that block's proportional share of the distance. Each block therefore gets its own
range join, and each candidate pair is verified on the full vectors in the first block to find it.

A range join bisects its block along successive axes until the cells are small enough, and splits
any cell that is still oversized into chunks along a Z-order curve. A point is sent only to chunks
whose bounding boxes are in range, and is shuffled as quantized coordinates. Full vectors are
fetched only for points that have a candidate. Bounding-box pruning becomes less effective as the
threshold decreases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    log2,
    lpad,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
)

from panelforge.llm.arrays import (
    column_to_numpy,
    offsets_to_row_indices,
    pack_rows,
    unpack_ragged,
    unpack_rows,
)
from panelforge.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    assign_components,
    deduplicate_by_fingerprint,
)
from panelforge.llm.fitting import sigmoid
from panelforge.llm.tasks import (
    map_batches,
    map_groups,
    shuffle_partitions,
    store,
    stored_result,
)
from panelforge.llm.tiles import tiled_join
from panelforge.operators.joins import lookup_join
from panelforge.operators.ordering import add_row_numbers

# Rotated coordinates are rounded to multiples of 1 / QUANTIZATION_SCALE. Block distances are then
# exact in single precision, so all tasks agree on which block is the first to find a pair.
QUANTIZATION_SCALE = 1024

# Number of points in a chunk that are probed as one batch, with its own bounding box.
LEAF_ROWS = 256

Z_ORDER_BITS = 62

SUBSPACE_KEY = ["space", "block"]
TILE_KEY = [*SUBSPACE_KEY, "left", "right"]
TILE_SIDE_SCHEMA = "space string, block int, left long, right long, chunk long"


@stored_result
def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_dimensions: int = 8,
    chunk_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with the same ``label`` and cosine >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether its id is the
    component id). Cosines are computed in double precision, and there are no false negatives; the
    other arguments affect only performance.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or
    contains a null or non-finite value. Vectors of different lengths are never linked. Repeated
    rows count as duplicates; different vectors with the same id are compared separately but may end
    up in one component. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or not 1 <= block_dimensions <= 31 or chunk_rows < 1:
        raise ValueError(
            "Expected a cosine, blocks of 1 to 31 dimensions and chunks with rows"
        )
    join = SubspaceJoin(threshold, block_dimensions, seed)
    items = store(_fingerprint_embeddings(embeddings), "vectors")
    schema = """fingerprint binary, node long, copies long, space string, unit binary,
        rotated binary, blocks int, points array<array<int>>, curve array<long>"""
    nodes = store(
        map_batches(deduplicate_by_fingerprint(items, "vec_id"), join.rotate, schema),
        "nodes",
    )
    points = store(_build_chunked_points(nodes, chunk_rows), "points")

    quantized = points.join(
        nodes.select("fingerprint", "rotated").hint("merge"), "fingerprint"
    )
    chunks = quantized.drop("blocks", "point").unionByName(join.partners(points), True)
    schema = f"{TILE_SIDE_SCHEMA}, fingerprints binary, rotated binary"
    tile_sides = map_groups(
        _group_without_coalescing(chunks, [*SUBSPACE_KEY, "chunk"]), join.send, schema
    )
    candidates = map_groups(
        _group_without_coalescing(tile_sides, TILE_KEY),
        join.screen,
        f"{TILE_SIDE_SCHEMA}, fingerprint binary",
    )

    full_vectors = nodes.drop("space", "blocks", "points", "curve")
    candidate_vectors = store(candidates, "candidates").join(
        full_vectors.hint("merge"), "fingerprint"
    )
    link_stats = store(
        map_groups(
            _group_without_coalescing(candidate_vectors, TILE_KEY),
            join.verify,
            LINK_STATS_SCHEMA,
        ),
        "tallies",
    )
    return assign_components(
        items.select("vec_id", "fingerprint"), "vec_id", nodes, link_stats
    )


def _group_without_coalescing(rows: DataFrame, keys: list[str]) -> GroupedData:
    """Group by ``keys`` without partition coalescing, as the groups are small but CPU-intensive."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _build_chunked_points(nodes: DataFrame, chunk_rows: int) -> DataFrame:
    """Return one row per node and block, with its chunk. Leading Z-order bits identify the cell."""
    split_depth = greatest(ceil(log2(count("*") / chunk_rows)), lit(0)).cast("int")
    spaces = store(nodes.groupBy("space").agg(split_depth.alias("halvings")), "spaces")
    points = (
        lookup_join(nodes.drop("unit", "rotated"), spaces, ["space"])
        .select("*", posexplode("curve").alias("block", "z"))
        .withColumn("cell", expr(f"shiftright(z, {Z_ORDER_BITS} - halvings)"))
        .selectExpr(
            *SUBSPACE_KEY,
            "cell",
            "z",
            "fingerprint",
            "blocks",
            "points[block] AS point",
        )
    )
    ranked = add_row_numbers(
        points, "rank", ["z", "fingerprint"], [*SUBSPACE_KEY, "cell"]
    )
    chunk = expr(f"shiftleft(cell, 31) + rank div {chunk_rows}").alias("chunk")
    return ranked.select(*SUBSPACE_KEY, chunk, "fingerprint", "blocks", "point")


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add each vector's comparison ``space`` and ``fingerprint``, which is null for invalid rows."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_normalisable = is_finite & exists(vector, lambda value: value != 0)
    is_valid = isnotnull("vec_id") & isnotnull("label") & is_normalisable
    space = concat_ws(" ", size(vector), col("label").cast("string"))
    hashes = [
        lpad(F.hex(xxhash64(lit(salt), space, vector)), 16, "0") for salt in range(2)
    ]
    return embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, unhex(concat(*hashes))).alias("fingerprint"),
        space.alias("space"),
        vector.alias("vector"),
    )


@dataclass(frozen=True)
class SubspaceJoin:
    """The stages of the join, over blocks of ``width`` coordinates after a seeded rotation."""

    threshold: float
    width: int
    seed: int

    def budget(self, blocks):
        """Return the squared distance bound per block, allowing for worst-case quantization error."""
        return (
            QUANTIZATION_SCALE * ((2 - 2 * self.threshold) / blocks) ** 0.5
            + self.width**0.5
            + 0.01
        ) ** 2

    def rotate(self, nodes: pa.RecordBatch) -> Iterator[dict]:
        """Add each node's unit vector, quantized rotation and per-block Z-order values."""
        lengths = column_to_numpy(nodes["vector"].value_lengths())
        for length in np.unique(lengths):
            rows = nodes.filter(lengths == length)
            vectors = column_to_numpy(rows["vector"].flatten()).reshape(-1, length)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

            blocks = math.ceil(length / self.width)
            gaussian = np.random.default_rng(self.seed).normal(
                size=(blocks * self.width, length)
            )
            rotated = np.rint(
                QUANTIZATION_SCALE * unit_vectors @ np.linalg.qr(gaussian).Q.T
            ).astype(np.int16)
            points = pa.FixedSizeListArray.from_arrays(rotated.ravel(), self.width)
            z_values = _z_order(rotated.reshape(-1, self.width), blocks)
            yield {
                **{
                    name: rows[name]
                    for name in ("fingerprint", "node", "copies", "space")
                },
                "unit": pack_rows(unit_vectors),
                "rotated": pack_rows(rotated),
                "blocks": np.full(len(rows), blocks),
                "points": pa.FixedSizeListArray.from_arrays(points, blocks),
                "curve": pa.FixedSizeListArray.from_arrays(z_values, blocks),
            }

    def partners(self, points: DataFrame) -> DataFrame:
        """Pair each ``chunk`` with every in-range ``partner`` (itself included) and its bounds."""
        keys = [*SUBSPACE_KEY, "blocks"]
        axes = [col("point")[axis] for axis in range(self.width)]
        low = array(*map(F.min, axes))
        high = array(*map(F.max, axes))
        boxes = points.groupBy(*keys, "chunk").agg(low.alias("low"), high.alias("high"))
        boxes = store(boxes, "boxes")
        left, right = (
            boxes.toDF(*keys, s, f"{s}_low", f"{s}_high") for s in ("left", "right")
        )
        gaps = [
            greatest(
                col("left_low")[axis] - col("right_high")[axis],
                col("right_low")[axis] - col("left_high")[axis],
                lit(0),
            )
            for axis in range(self.width)
        ]
        in_range = sum(gap * gap for gap in gaps) <= self.budget(col("blocks"))
        pairs = tiled_join(left, right, keys).filter(in_range)
        partner_columns = ["right AS partner", "right_low AS low", "right_high AS high"]
        return pairs.selectExpr(*SUBSPACE_KEY, "left AS chunk", *partner_columns)

    def send(self, rows: pa.RecordBatch) -> Iterator[dict]:
        """Given a chunk's points and partners, emit the points in range of each partner's box."""
        points, partners = (
            rows.filter(rows[name].is_valid()) for name in ("rotated", "partner")
        )
        block = rows["block"][0].as_py()
        chunk = rows["chunk"][0].as_py()
        fingerprints = unpack_rows(points["fingerprint"], np.uint64)
        rotated = unpack_rows(points["rotated"], np.int16).reshape(
            len(points), -1, self.width
        )
        coords = rotated[:, block].T.astype(np.int32, "C")
        block_bound = self.budget(rotated.shape[1])
        for box in partners.select(["partner", "low", "high"]).to_pylist():
            gaps = coords - np.clip(
                coords, np.vstack(box["low"]), np.vstack(box["high"]), dtype=np.int32
            )
            in_range = np.flatnonzero((gaps * gaps).sum(axis=0) <= block_bound)
            if len(in_range):
                yield {
                    **{name: rows[name][:1] for name in (*SUBSPACE_KEY, "chunk")},
                    "left": [min(chunk, box["partner"])],
                    "right": [max(chunk, box["partner"])],
                    "fingerprints": [fingerprints[in_range].tobytes()],
                    "rotated": [rotated[in_range].tobytes()],
                }

    def screen(self, tile: pa.RecordBatch) -> Iterator[dict]:
        """Filter a tile (a pair of chunks) to the points that belong to a candidate pair."""
        fingerprints, offsets = unpack_ragged(tile["fingerprints"], "V16")
        rotated = unpack_ragged(tile["rotated"], np.int16)[0].reshape(
            len(fingerprints), -1, self.width
        )
        side = offsets_to_row_indices(offsets)
        has_candidate = np.zeros(len(fingerprints), bool)
        for rows, columns, _ in self._candidates(
            tile, column_to_numpy(tile["chunk"])[side], rotated
        ):
            has_candidate[rows] = has_candidate[columns] = True
        keys = {
            name: tile[name].take(side[has_candidate]) for name in (*TILE_KEY, "chunk")
        }
        yield {**keys, "fingerprint": fingerprints[has_candidate].tolist()}

    def verify(self, tile: pa.RecordBatch) -> Iterator[dict]:
        """Check candidate pairs against the cosine threshold on full vectors and emit link stats."""
        unit_vectors = unpack_rows(tile["unit"], np.float64)
        rotated = unpack_rows(tile["rotated"], np.int16).reshape(
            len(tile), -1, self.width
        )
        accumulator = LinkAccumulator(
            tile["fingerprint"],
            column_to_numpy(tile["node"]),
            column_to_numpy(tile["copies"]),
        )
        for rows, columns, mask in self._candidates(
            tile, column_to_numpy(tile["chunk"]), rotated
        ):
            accumulator.add(
                rows,
                columns,
                mask & (unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold),
            )
        yield accumulator.result()

    def _candidates(
        self, tile: pa.RecordBatch, chunks: np.ndarray, rotated: np.ndarray
    ) -> Iterator[tuple]:
        """Range-join two chunks, or self-join one, and yield candidate pairs as boolean matrices.

        A pair is a candidate if this block is the first to find it, and if its distance over all
        blocks is in range up to quantization error.
        """
        block, left, right = (
            tile[name][0].as_py() for name in ("block", "left", "right")
        )
        blocks = rotated.shape[1]
        block_bound, total_bound = (
            math.floor(n * self.budget(blocks)) for n in (1, blocks)
        )
        order = np.argsort(_z_order(rotated[:, block], blocks))
        probes, targets = (order[chunks[order] == side] for side in (left, right))

        points = rotated[:, block].astype(np.float32)
        rank = np.argsort(order)
        full_vectors = rotated.reshape(len(rotated), -1).astype(np.float32)
        for start in range(0, len(probes), LEAF_ROWS):
            rows = probes[start : start + LEAF_ROWS]
            columns = targets[start:] if left == right else targets
            clipped = np.clip(
                points[columns], points[rows].min(axis=0), points[rows].max(axis=0)
            )
            columns = columns[
                ((points[columns] - clipped) ** 2).sum(axis=1) <= block_bound
            ]
            mask = _within_distance(points[rows], points[columns], block_bound)
            if left == right:
                mask &= rank[rows, None] < rank[columns]
            rows, columns, mask = _drop_empty_rows_and_columns(rows, columns, mask)
            mask &= _within_distance(
                full_vectors[rows], full_vectors[columns], total_bound
            )
            rows, columns, mask = _drop_empty_rows_and_columns(rows, columns, mask)
            for prev_block in range(block if mask.size else 0):
                mask &= ~_within_distance(
                    rotated[rows, prev_block], rotated[columns, prev_block], block_bound
                )
                rows, columns, mask = _drop_empty_rows_and_columns(rows, columns, mask)
            yield rows, columns, mask


def _z_order(points: np.ndarray, blocks: int) -> np.ndarray:
    """Compute each point's Z-order value by interleaving the leading bits of its coordinates.

    Rotated coordinates are approximately normal, so they are first mapped to a near-uniform
    distribution in which each bit splits the points in half.
    """
    width = points.shape[1]
    bits = min(QUANTIZATION_SCALE.bit_length(), Z_ORDER_BITS // width)
    quantiles = sigmoid(1.7 * math.sqrt(blocks * width) / QUANTIZATION_SCALE * points)
    levels = np.minimum(quantiles * 2**bits, 2**bits - 1).astype(np.int64)
    z_values = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in levels.T:
            z_values = z_values << 1 | axis >> bit & 1
    return z_values << Z_ORDER_BITS - bits * width


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_distance: int
) -> np.ndarray:
    left = left.astype(np.float32, copy=False)
    right = right.astype(np.float32, copy=False)
    scores = 2 * left @ right.T
    scores -= (right**2).sum(axis=1)
    return scores >= (left**2).sum(axis=1, keepdims=True) - max_sq_distance


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, found: np.ndarray
) -> tuple:
    """Drop the all-false rows and columns from a boolean matrix and its index arrays."""
    row_mask = found.any(axis=1)
    column_mask = found.any(axis=0)
    return rows[row_mask], columns[column_mask], found[row_mask][:, column_mask]
