"""Test the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm import jaccard_join as join_module
from panelforge.llm import shingle_sets
from panelforge.llm.arrays import lengths_to_offsets
from panelforge.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    generate_candidate_pairs,
)
from panelforge.llm.set_families import cluster_into_families, intersection_sizes
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)


def generate_corpus() -> list[tuple]:
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "a b c d e f g h",
        "x " * 50,
        "x " * 9,
    ]
    passage = generate_text(rng, 60)
    for _ in range(25):
        original = generate_text(rng, rng.randint(5, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(4)
        ]
        texts.append(f"{passage} {generate_text(rng, rng.randint(0, 25))}")
    frequent_text = generate_text(rng, 120)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 5)) for _ in range(130)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


def brute_force_dedup(
    rows: list[tuple], threshold_pct: int, shingle_words: int
) -> list[tuple]:
    sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + shingle_words]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return [
        (doc_id, len(sets[doc_id]), component, n_links, doc_id == component)
        for doc_id, (n_links, component) in find_connected_components(
            list(sets), edges
        ).items()
    ]


def test_links_and_components_match_brute_force(spark):
    assert sorted(
        jaccard_join(create_documents_df(spark, generate_corpus())).collect()
    ) == brute_force_dedup(generate_corpus(), 75, 5)


def test_splitting_families_and_posting_lists_preserves_links(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "COHORT_SETS", 16)
    result_df = jaccard_join(
        create_documents_df(spark, generate_corpus(), 5), threshold=0.8, shingle_words=3
    )
    assert sorted(result_df.collect()) == brute_force_dedup(generate_corpus(), 80, 3)


def test_skipping_connected_families_preserves_components(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "COHORT_SETS", 4)
    result_df = jaccard_join(
        create_documents_df(spark, generate_corpus()), count_links=False
    )
    assert sorted(result_df.collect()) == [
        (*row[:3], row[4]) for row in brute_force_dedup(generate_corpus(), 75, 5)
    ]


def test_comparisons_scale_linearly_with_near_duplicates(spark, monkeypatch):
    original_compare = join_module._compared
    comparison_counts = []
    rng = random.Random(1)

    def compare_spy(pairs_df, *args):
        comparison_counts[-1] += pairs_df.count()
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(join_module, "_compared", compare_spy)
    monkeypatch.setattr(shingle_sets, "COHORT_SETS", 8)
    original = generate_text(rng, 200)
    for n_docs in (400, 800):
        comparison_counts.append(0)
        docs_df = create_documents_df(
            spark, [(doc_id, f"{original} copy {doc_id}") for doc_id in range(n_docs)]
        )
        assert jaccard_join(docs_df, count_links=False).filter("kept").count() == 1
    assert (
        comparison_counts[0] < 400 and comparison_counts[1] < 2.2 * comparison_counts[0]
    )


def test_different_texts_with_same_id_are_compared_separately(spark):
    rows = [(1, "a b"), (2, "a b"), (2, "c d"), (3, "c d")]
    result_df = jaccard_join(create_documents_df(spark, rows)).select(
        "doc_id", "component_id", "n_links"
    )
    assert sorted(result_df.collect()) == [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(*row, *COLLIDING_COLUMNS) for row in rows[2:]]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=8))
def test_intersection_sizes_are_exact(sets):
    shingles = np.array(
        [shingle for shingle_set in sets for shingle in shingle_set], np.uint64
    )
    families = list(
        cluster_into_families(
            shingles,
            lengths_to_offsets(np.array([len(shingle_set) for shingle_set in sets])),
        )
    )
    assert sorted(np.concatenate([indices for indices, _ in families])) == list(
        range(len(sets))
    )
    for (rows, left), (columns, right) in itertools.product(families, repeat=2):
        expected = [
            [len(sets[row] & sets[column]) for column in columns] for row in rows
        ]
        assert intersection_sizes(left, right).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(1, 5), st.integers(0, 7)), min_size=1
    )
)
def test_block_skipping_yields_exactly_the_pairs_within_size_bounds(entries):
    batches = generate_candidate_pairs(*np.array(entries).T, limit=3)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    assert actual == [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(entries), 2)
        if left[0] == right[0] and left[1] <= right[2] and right[1] <= left[2]
    ]
