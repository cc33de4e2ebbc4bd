"""Test the subspace similarity join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql.functions import lit

from panelforge import limits
from panelforge.llm import embedding_dedup
from panelforge.llm.embedding_dedup import link_embeddings
from panelforge.llm.tasks import store
from panelforge.llm.tiles import TILE_ROWS
from panelforge.sources.tables import create_small_df
from tests.llm.corpora import COLLIDING_COLUMNS, find_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors(dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(30, dimensions))[
        np.minimum(rng.integers(45, size=600), 29)
    ]
    noise = rng.choice([0, 0.1, 0.25, 0.3, 0.4], (600, 1)) * rng.normal(
        size=centres.shape
    )
    scaled = (centres + noise) * rng.choice([1, 1, 1e-3, 50], (600, 1))
    return [
        (7 * n - 99, vector.tolist(), int(n % 5 == 0))
        for n, vector in enumerate(scaled)
    ]


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, matrix, labels = zip(*rows)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    edges = [
        (ids[i], ids[j])
        for i, j in itertools.combinations(range(len(ids)), 2)
        if labels[i] == labels[j] and cosines[i, j] >= threshold
    ]
    return [
        (vec_id, *info, vec_id == info[1])
        for vec_id, info in find_connected_components(ids, edges).items()
    ]


def test_links_and_components_match_brute_force(spark):
    rows = vectors(64)
    df = create_small_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, lit("other"))
    )
    assert sorted(link_embeddings(df).collect()) == brute_force_dedup(rows, 0.93)


def test_finds_all_links_with_small_chunks_and_uneven_blocks(spark, set_conf):
    set_conf(limits.SMALL_TABLE_ROWS.key, 0)
    set_conf(TILE_ROWS.key, 3)
    rows = vectors(7)
    df = create_small_df(spark, rows, EMBEDDINGS_SCHEMA)
    actual = link_embeddings(df, 0.97, block_dimensions=3, chunk_rows=40)
    assert sorted(actual.collect()) == brute_force_dedup(rows, 0.97)


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(None, 0, None, True)] + [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (None, [1.0, 2.0], 1),
        (30, [1e-200, 2e-200], 1),
        *[(31, [1e200, 2e200], 1)] * 2,
    ]
    actual = (
        link_embeddings(create_small_df(spark, rows, EMBEDDINGS_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]


def test_threshold_is_inclusive_and_duplicate_ids_are_allowed(spark):
    rows = [
        (1, [1.0, 0, 0, 0], 1),
        (2, [1.0, 1, 1, 1], 1),
        (2, [1.0, -1, -1, -1.000001], 1),
    ]
    actual = link_embeddings(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA),
        threshold=0.5,
        block_dimensions=2,
    )
    assert sorted(actual.select("vec_id", "n_links").collect()) == [
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_fetches_full_vectors_only_for_candidate_pairs(spark, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(1500, 64))
    row_counts = {}
    matrix[:20] = matrix[20:40] + 0.2 * matrix[:20]

    def store_and_count(df, purpose):
        stored_df = store(df, purpose)
        row_counts[purpose] = stored_df.count()
        return stored_df

    monkeypatch.setattr(embedding_dedup, "store", store_and_count)
    embeddings_df = create_small_df(
        spark, [(n, vector, 1) for n, vector in enumerate(matrix)], EMBEDDINGS_SCHEMA
    )
    assert (
        link_embeddings(embeddings_df, chunk_rows=200).filter("n_links = 1").count()
        == 40
    )
    assert row_counts["candidates"] == 40


def test_handles_empty_input(spark):
    assert (
        link_embeddings(create_small_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
