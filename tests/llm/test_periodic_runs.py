"""Test periodic run detection against a brute-force search of every period and position."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelforge.llm import queries
from panelforge.llm.arrays import mix64
from panelforge.llm.periodic_runs import collapse_runs, longest_run
from panelforge.llm.square_catchers import (
    PeriodicRunDetector,
    PeriodicSpans,
    concat_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_data_folder,
)

# Repeat short patterns a few times each to produce adjacent, overlapping and nested runs.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(1, 3), max_size=5),
    lambda children: st.lists(st.tuples(children, st.integers(1, 5)), max_size=3).map(
        lambda parts: [
            word for pattern, repeats in parts for word in pattern * repeats
        ][:400]
    ),
    max_leaves=8,
)


def brute_force_runs(
    words: list, min_length: int = 2, min_exponent: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, sorted by start and then period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        matches = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(min_length, min_exponent * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def compute_expected_runs_and_words(
    words: list[str], *limits: int
) -> tuple[list, list[str]]:
    runs = brute_force_runs(words, *limits)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped_indices]


def runs_to_tuples(runs: PeriodicSpans) -> list[tuple[int, int, int]]:
    return sorted(
        zip(runs.start.tolist(), (runs.end - runs.start).tolist(), runs.period.tolist())
    )


def detect_runs_incrementally(
    words: list[int], batch_size: int, max_period: int
) -> list[tuple[int, int, int]]:
    hashes = mix64(np.array(words, np.uint64))
    detector = PeriodicRunDetector(len(words), max_period)
    closed_runs = [
        detector.append(hashes[offset : offset + batch_size])
        for offset in range(0, len(words), batch_size)
    ]
    return runs_to_tuples(concat_spans([*closed_runs, detector.open_runs()]))


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_SEQUENCES, st.sampled_from([3, 16, 1000]), st.integers(0, 200))
def test_detector_finds_all_runs_regardless_of_batch_size(
    words, batch_size, max_period
):
    expected = sorted(run for run in brute_force_runs(words) if run[2] <= max_period)
    assert detect_runs_incrementally(words, batch_size, max_period) == expected


@settings(max_examples=20, deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_tandem_repeat_is_reported_as_soon_as_it_completes(words):
    detector = PeriodicRunDetector(60, 30)
    for prefix_length, word in enumerate(words[:60], start=1):
        detector.append(mix64(np.array([word], np.uint64)))
        suffix_runs = sorted(
            run
            for run in brute_force_runs(words[:prefix_length])
            if run[0] + run[1] == prefix_length
        )
        assert runs_to_tuples(detector.open_runs()) == suffix_runs


def test_handles_highly_repetitive_and_hash_adversarial_sequences():
    previous, fibonacci = [1], [1, 2]
    while len(fibonacci) < 4000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [1 + n.bit_count() % 2 for n in range(8192)]
    for words in (fibonacci, thue_morse):
        assert detect_runs_incrementally(words, 1000, len(words)) == sorted(
            brute_force_runs(words)
        )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_collapse_runs_matches_brute_force(spark, limits):
    rng = random.Random(4)
    repetitive_texts = [
        " ".join(
            f"{generate_text(rng, rng.randrange(1, 12))}\n" * rng.randrange(7)
            for _ in "abc"
        )
        for _ in range(150)
    ]
    boundary_texts = [
        "x x x",
        "x x x",
        "x " * 5,
        "x " * 6,
        "x y " * 3 + "x",
        "x y " * 4,
        "X x x x x x",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, *repetitive_texts]),
        (None, "x\t" * 9),
        *[(-1, "é " * 7)] * 2,
    ]
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, collapsed_words = compute_expected_runs_and_words(words, *limits)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(collapsed_words),
                runs,
                " ".join(collapsed_words),
            )
        )
    actual = collapse_runs(
        create_documents_df(spark, rows, partitions=1), *limits
    ).collect()
    assert actual == expected


def test_finds_nested_runs_across_a_very_long_text(spark):
    text = "start " + ("0 " * 100_000 + "1 ") * 4 + "end"
    row = collapse_runs(create_documents_df(spark, [(1, text)])).first()
    inner_runs = [(1 + 100_001 * i, 100_000, 1) for i in range(4)]
    assert row.runs == [inner_runs[0], (1, 400_004, 100_001), *inner_runs[1:]]
    assert row.collapsed == "start 0 1 end"


def test_longest_run_breaks_ties_by_earliest_start(spark):
    rows = [(1, "a " * 6 + "b c " * 4 + "d " * 8), (2, "none")]
    result_df = collapse_runs(create_documents_df(spark, rows)).select(
        "doc_id", longest_run(col("runs"))
    )
    assert dict(result_df.collect()) == {1: (6, 8, 2), 2: None}


def test_empty_input_null_text_and_invalid_min_exponent(spark, tmp_path):
    assert (
        queries.periodic_runs(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
    assert collapse_runs(create_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, 0, [], "")
    ]
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(create_documents_df(spark, []), min_exponent=1)
