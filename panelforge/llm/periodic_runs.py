"""Detect and collapse consecutively repeated word sequences, common in scraped and generated text.

Documents are processed map-side, so there is no shuffle by key and no skew from large sources or
groups of duplicates. A task's texts pass through ``PeriodicRunDetector`` as a single stream, with
word hashes salted per text so that runs cannot cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from panelforge.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.square_catchers import (
    PeriodicRunDetector,
    PeriodicSpans,
    concat_spans,
)
from panelforge.llm.tasks import map_texts, repartition_if_small
from panelforge.llm.words import split_words

COLLAPSED_SCHEMA = """doc_id long, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>, collapsed string"""

# Number of words fed to the detector per step. Affects working memory only, not the result.
STEP_WORDS = 32_768


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Find each document's periodic runs, and keep only the first period of each.

    Words are split on ASCII whitespace, compared case-sensitively and indexed from 0. A run is a
    maximal span in which words ``period`` apart are equal, where ``period`` is the smallest such
    distance. A run is reported if it has at least ``min_length`` words and ``min_exponent``
    periods. Runs may overlap and nest; a word is dropped if it falls after the first period of any
    run that contains it.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` (sorted by
    start, then period) and ``collapsed`` (the remaining words joined by single spaces).

    A null, empty or blank text has no words or runs and collapses to an empty string. Long texts
    are searched in full for runs of any period, using about 150 bytes of memory per word. Null ids
    and duplicate rows are preserved, and empty input gives an empty result. Other columns are
    ignored.
    """
    if min_exponent < 2:
        raise ValueError("A run holds its period at least twice")
    collapse_batch = partial(
        _collapse_batch, min_length=min_length, min_exponent=min_exponent
    )
    return map_texts(
        repartition_if_small(select_id_and_text(docs)), collapse_batch, COLLAPSED_SCHEMA
    )


def longest_run(runs: Column) -> Column:
    """Return the longest of a document's ``runs`` (the first on ties), or null if it has none."""
    lengths = runs["length"]
    return get(runs, array_position(lengths, array_max(lengths)).cast("int") - 1)


def _collapse_batch(
    docs: pa.RecordBatch, min_length: int, min_exponent: int
) -> Iterator[dict]:
    words, offsets = split_words(docs["text"])
    runs = _find_runs(words, offsets, min_length, min_exponent)
    doc_indices = np.searchsorted(offsets, runs.start, "right") - 1
    fields = (runs.start - offsets[doc_indices], runs.end - runs.start, runs.period)
    run_structs = pa.StructArray.from_arrays(fields, ("start", "length", "period"))

    drop_start_counts = np.bincount(runs.start + runs.period, minlength=len(words) + 1)
    keep_mask = (
        np.cumsum(drop_start_counts - np.bincount(runs.end, minlength=len(words) + 1))[
            :-1
        ]
        == 0
    )
    kept_offsets = lengths_to_offsets(keep_mask)[offsets]
    kept_words = pa.ListArray.from_arrays(kept_offsets, words.filter(keep_mask))
    yield {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(offsets),
        "n_dropped": np.diff(offsets - kept_offsets),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(runs.start, offsets), run_structs
        ),
        "collapsed": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }


def _find_runs(
    words: pa.Array, offsets: np.ndarray, min_length: int, min_exponent: int
) -> PeriodicSpans:
    """Return the runs that meet both thresholds, sorted by start in the stream, then by period."""
    stream = (
        mix64(
            hash_strings(words)
            + GOLDEN_RATIO_64 * offsets_to_row_indices(offsets).view(np.uint64)
        )
        | 1
    )
    detector = PeriodicRunDetector(
        len(stream), int(np.diff(offsets).max() // min_exponent)
    )
    chunks = np.split(stream, range(STEP_WORDS, len(stream), STEP_WORDS))
    runs = concat_spans([*map(detector.append, chunks), detector.open_runs()])
    runs = runs.take(
        runs.end - runs.start >= np.maximum(min_length, min_exponent * runs.period)
    )
    return runs.take(np.lexsort((runs.period, runs.start)))
