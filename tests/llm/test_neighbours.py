"""Test collision-counting LSH against brute-force inner-product search on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.llm import collision_counting, queries
from panelforge.llm.collision_counting import (
    HALF_WIDTH,
    LshConfig,
    IndexSegment,
    Vectors,
    threshold_bitmaps,
)
from panelforge.llm.neighbours import TILE_BYTES, find_neighbours, compute_recall
from panelforge.sources.tables import create_small_df

COLLIDING_COLUMNS = [
    "id",
    "norm",
    "vector",
    "segment",
    "floor",
    "tile",
    "rank",
    "score",
]


def create_embeddings_df(spark, rows):
    schema = ", ".join(
        [
            "vec_id long, embedding array<double>",
            *[f"{name} int" for name in COLLIDING_COLUMNS],
        ]
    )
    return create_small_df(
        spark, [(*row, *range(len(COLLIDING_COLUMNS))) for row in rows], schema
    )


def brute_force_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-np.multiply(query, vector).sum(), vec_id) for vec_id, vector in candidates
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(neighbours)


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").astype(
        bool
    )


def generate_unit_vectors(count: int, dimensions: int, seed: int = 0) -> Vectors:
    values = np.random.default_rng(seed).normal(size=(count, dimensions))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return Vectors(np.arange(count), values, np.ones(count))


@pytest.mark.parametrize("count", [1, 2, 3, 7, 128, 1024])
def test_threshold_bitmaps_matches_unpacked_bit_counts(count):
    bitmaps = np.random.default_rng(count).integers(0, 2**64, (count, 2, 3), np.uint64)
    for threshold in {0, 1, count // 2, count // 2 + 1, count}:
        expected = unpack_bitmaps(bitmaps).sum(axis=0) >= threshold
        assert (unpack_bitmaps(threshold_bitmaps(threshold, bitmaps)) == expected).all()


@pytest.mark.parametrize("count", [100, 1000])
def test_candidates_include_all_vectors_meeting_collision_threshold(count):
    vectors = generate_unit_vectors(count, 16)
    family = LshConfig().family(16)
    projected = family.directions[:, :-1] @ vectors.values.T
    radii = np.linspace(0, 1.5, 30)
    distances = np.abs(projected[:, :30, None] - projected[:, None])
    expected = (distances <= HALF_WIDTH * radii[:, None] + 1e-12).sum(
        axis=0
    ) >= family.threshold
    actual = unpack_bitmaps(
        IndexSegment(vectors, family).colliding(projected[:, :30], radii + 1e-12)
    )[:, :count]
    assert (actual >= expected).all()
    assert count > collision_counting.PAGES or (actual == expected).all()


def test_achieves_high_recall_while_verifying_few_candidates(monkeypatch):
    vectors = generate_unit_vectors(4096, 64)
    query_vectors = generate_unit_vectors(100, 64, seed=1)
    verified_counts = []
    original_products = collision_counting._products

    def products_spy(left, rows, *args):
        verified_counts.append(len(rows))
        return original_products(left, rows, *args)

    monkeypatch.setattr(collision_counting, "_products", products_spy)
    result = IndexSegment(vectors, LshConfig().family(64)).search(
        query_vectors, np.full(100, -np.inf), 10, False
    )
    tenth_best_scores = np.sort(query_vectors.values @ vectors.values.T)[:, -10]
    assert (
        result.score >= tenth_best_scores[result.query] - 1e-12
    ).sum() >= 0.95 * 1000
    assert sum(verified_counts) < 0.15 * 100 * 4096


def test_search_on_mixed_norm_clusters_has_high_recall_and_is_independent_of_tiling(
    spark, set_conf
):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(8, 24))[rng.integers(8, size=1500)] + rng.normal(
        size=(1500, 24)
    )
    values[:300] = values[0] + 0.01 * rng.normal(size=(300, 24))
    rows = list(enumerate((values * rng.lognormal(0, 0.5, (1500, 1))).tolist()))
    embeddings_df = create_embeddings_df(spark, rows)
    queries_df = create_embeddings_df(spark, rows[::25])
    exact_df = find_neighbours(
        embeddings_df, queries_df, 10, hashing=LshConfig(recall=1), segment_rows=80
    )
    assert sorted(exact_df.collect()) == brute_force_neighbours(rows, rows[::25], 10)

    approx_df = find_neighbours(embeddings_df, queries_df, 10, segment_rows=80)
    assert compute_recall(approx_df, exact_df) >= 0.95
    assert compute_recall(exact_df.where("rank <= 5"), exact_df) == 0.5
    set_conf(TILE_BYTES.key, 5000)
    tiled_df = find_neighbours(
        embeddings_df.repartition(7), queries_df, 10, segment_rows=80
    )
    assert sorted(tiled_df.collect()) == sorted(approx_df.collect())


def test_handles_edge_case_rows_ties_and_many_duplicates(spark):
    valid_rows = [(vec_id, [1.0, 2.0]) for vec_id in range(100, 400)]
    valid_rows += [
        (1, [2.0, 1.5]),
        (2, [-1.0, -2.0]),
        (3, [1e-200, 0.0]),
        (-4, [1e100, -1e100]),
    ]
    valid_rows += [(5, [1.0, 0.0, 0.0]), (6, [-3.0, 0.0, 0.0]), (7, [4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(spark, rows).repartition(3)
    result_df = find_neighbours(embeddings_df, embeddings_df, k=3, segment_rows=4)
    assert sorted(result_df.collect()) == brute_force_neighbours(
        valid_rows, valid_rows, 3
    )


def test_external_queries_can_match_vectors_with_same_id(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1.0, 0.0]), (1, [0.0, 2.0])])
    actual = find_neighbours(
        embeddings_df, embeddings_df, k=5, skip_own=False
    ).collect()
    assert sorted(actual) == [
        (1, 1, 1, 1.0),
        (1, 1, 1, 4.0),
        (1, 2, 1, 0.0),
        (1, 2, 1, 0.0),
    ]


def test_empty_embeddings_or_queries_return_no_rows(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = create_embeddings_df(spark, [])
    assert (
        find_neighbours(empty_df, embeddings_df).collect()
        == find_neighbours(embeddings_df, empty_df).collect()
        == []
    )


def test_recall_on_sample_vectors(spark, medium_dir):
    embeddings_pdf = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    rows = [
        (vec_id, vector.astype(float))
        for vec_id, vector in zip(embeddings_pdf["vec_id"], embeddings_pdf["embedding"])
    ]
    expected = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    result_df = queries.nearest_neighbours(spark, medium_dir)
    assert (
        result_df.count() == len(expected)
        and result_df.agg(F.max("rank")).first()[0] == 20
    )
    matches = set(result_df.drop("rank").collect()) & {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert len(matches) >= 0.95 * len(expected)
