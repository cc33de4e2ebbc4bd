"""Test the array helpers, key counter, connected components and bounded sampling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm.arrays import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    pack_ragged,
    slice_by_weight,
    row_sums,
    unpack_ragged,
)
from panelforge.llm.components import connected_components
from panelforge.llm.fitting import sample_labelled_docs, minimise_lbfgs
from panelforge.llm.key_counts import KEY_COUNTS_SCHEMA, KeyCounter
from panelforge.llm.tasks import repartition_and_group, map_groups, store, stored_result
from panelforge.llm.words import split_words
from panelforge.sources import files
from panelforge.sources.scratch import get_scratch_root
from panelforge.sources.tables import create_small_df
from tests.llm.corpora import find_connected_components, create_documents_df, words_of


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é", max_size=30)))
def test_string_hashes_are_collision_free_and_position_independent(strings):
    hashes = hash_strings(pa.array(["skipped", *strings], pa.string())[1:]).tolist()
    assert len(set(hashes)) == len(set(strings))
    assert hashes == [hash_strings(pa.array([string]))[0] for string in strings]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("a \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=12)))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [words_of(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-9, 9), max_size=4)), st.integers(1, 6))
def test_ragged_arrays_round_trip_sum_and_split(rows, limit):
    lengths = np.array([len(row) for row in rows], np.int64)
    values, offsets = unpack_ragged(
        pack_ragged(np.array(sum(rows, []), np.int16), lengths_to_offsets(lengths)),
        np.int16,
    )
    assert row_sums(values, offsets).tolist() == [sum(row) for row in rows]
    chunks = [rows[row_slice] for row_slice in slice_by_weight(lengths, limit)]
    assert sum(chunks, []) == rows
    assert all(len(chunk) == 1 or sum(map(len, chunk)) <= limit for chunk in chunks)


def test_key_counts_are_summed_across_blocks(spark):
    rows = [(i % 5, i * i % 37) for i in range(400)]
    counter = KeyCounter(buckets=7)

    def count_block_keys(block):
        keys = mix64(block["value"].to_numpy().astype(np.uint64))
        yield counter.report(
            block["block"][0].as_py(), *np.unique(keys, return_counts=True)
        )

    blocks = repartition_and_group(
        create_small_df(spark, rows, "block int, value long"), "block"
    )
    hashes = (
        mix64(np.array([value for _, value in rows], np.uint64)).view(np.int64).tolist()
    )
    assert dict(
        counter.totals(
            map_groups(blocks, count_block_keys, KEY_COUNTS_SCHEMA)
        ).collect()
    ) == Counter(hashes)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, tiny_tasks):
    path = random.Random(1).sample(range(-100, 100), 120)
    edges = [*zip(path, path[1:]), *[(1000, leaf) for leaf in range(900, 980)]]
    actual = connected_components(
        create_small_df(spark, edges, "node long, root long")
    ).collect()
    expected = find_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    assert sorted(actual) == [
        (node, root) for node, (_, root) in expected.items() if root < node
    ]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(100)]
    label_rows = [
        (doc_id, [0.0, 1.0, None, float("nan")][doc_id % 4])
        for doc_id in range(-50, 100)
    ]
    labels = create_small_df(spark, label_rows, "doc_id long, grade double")

    def collect_sample(partitions, max_rows, max_bytes):
        docs = create_documents_df(spark, rows, partitions)
        return sorted(
            sample_labelled_docs(docs, labels, "grade", max_rows, max_bytes).collect()
        )

    row_limited = collect_sample(2, 30, 10_000)
    byte_limited = collect_sample(5, 30, 200)
    assert (len(row_limited), len(byte_limited)) == (30, 20)
    assert set(byte_limited) < set(row_limited)
    assert {row.label for row in row_limited} == {0, 1}


def test_lbfgs_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(gradient)

    assert minimise_lbfgs(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-4)


def test_stored_result_cleans_up_intermediate_data(spark):
    @stored_result
    def double_ids(df):
        return store(df, "between").selectExpr("2 * id")

    initial_count = files.count_matching(spark, get_scratch_root(spark), "panelforge-*")
    assert sorted(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert (
        files.count_matching(spark, get_scratch_root(spark), "panelforge-*")
        == initial_count + 1
    )
