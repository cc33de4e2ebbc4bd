"""Select word stems associated with toxic texts, for use as the kernel's initial landmarks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_ragged,
    run_start_mask,
)
from panelforge.llm.sentences import BEGIN, END, Sentences
from panelforge.llm.tasks import BATCH_BYTES, map_texts, store

# A stem is either a fixed-length prefix of a longer word or a whole word with its end marker.
# This keeps a benign word distinct from the insults that have it as a prefix.
STEM_LENGTHS = (4, 5, 6, 7, 32)

# Number of candidate stems, ranked by toxic document frequency, from which landmarks are selected.
SHORTLIST_SIZE = 10_000

# G-statistic thresholds for a stem's association with the label: the required minimum (p of about
# 0.001), and a level that is unlikely to occur by chance even among millions of stems.
MIN_EVIDENCE = 10.0
STRONG_EVIDENCE = 30.0

# If this many stems occur in nearly the same texts, those texts are treated as near-duplicates.
NEAR_DUPLICATE_STEMS = 12


def select_toxic_stems(
    sample: DataFrame, toxic_rate: float, max_stems: int, shortlist_size: int
) -> dict[str, float]:
    """Return up to ``max_stems`` stems with their G statistics, given the sample's ``toxic_rate``."""
    if not 0 < toxic_rate < 1:
        return {}
    schema = "stem string, clean long, holders binary"
    stem_counts = store(
        map_texts(sample, count_stems, schema, limit=6 * BATCH_BYTES), "stems"
    )
    n_toxic = F.sum(octet_length("holders")) / 8
    n_clean = F.sum("clean")
    shortlist = (
        stem_counts.groupBy("stem")
        .agg(n_toxic.alias("toxic"), (n_toxic / (n_toxic + n_clean)).alias("share"))
        .filter((col("toxic") > 1) & (col("share") > (1 + toxic_rate) / 2))
        .orderBy(desc("toxic"), "stem")
        .limit(shortlist_size)
    )
    shortlisted_counts = stem_counts.join(broadcast(shortlist), "stem", "left_semi")
    return select_independent_stems(shortlisted_counts.collect(), toxic_rate, max_stems)


def count_stems(texts: pa.RecordBatch) -> Iterator[dict]:
    """Yield each stem's count of clean texts and the ``draw`` of each toxic text containing it."""
    sentences = Sentences(texts["text"])
    is_toxic = column_to_numpy(texts["toxic"])
    draws = texts["draw"]
    text_indices = offsets_to_row_indices(sentences.offsets[sentences.text_offsets])
    word_lengths = column_to_numpy(pc.utf8_length(sentences.vocabulary)) - len(
        BEGIN + END
    )
    for previous_length, stem_length in zip((0, *STEM_LENGTHS), STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(
            sentences.vocabulary, 0, len(BEGIN) + stem_length
        )
        stems = pc.if_else(word_lengths > stem_length, stems, sentences.vocabulary)
        stems = stems.dictionary_encode()
        has_new_stem = (word_lengths > previous_length)[sentences.words]
        stem_ids = column_to_numpy(stems.indices).astype(np.int64)[
            sentences.words[has_new_stem]
        ]
        pairs = np.sort(stem_ids << 32 | text_indices[has_new_stem])
        stem_ids, text_ids = np.divmod(pairs[run_start_mask(pairs)], 2**32)
        starts = np.flatnonzero(run_start_mask(stem_ids))
        offsets = np.append(starts, len(stem_ids))
        toxic_offsets = lengths_to_offsets(is_toxic[text_ids])[offsets]
        yield {
            "stem": stems.dictionary.take(stem_ids[starts]),
            "clean": np.diff(offsets - toxic_offsets),
            "holders": pack_ragged(
                column_to_numpy(draws)[text_ids[is_toxic[text_ids]]], toxic_offsets
            ),
        }


def strong_evidence_threshold(g_statistics: Iterable[float]) -> float:
    """Return the G-statistic threshold for strong evidence, lowered if even the top stem is weak."""
    return min(STRONG_EVIDENCE, max(2 * MIN_EVIDENCE, max(g_statistics, default=0) / 3))


def select_independent_stems(
    stem_counts: Iterable[tuple], toxic_rate: float, max_stems: int
) -> dict[str, float]:
    """Select the top stems, excluding benign words from a toxic text with many near-duplicates.

    A stem must remain significant after excluding the toxic texts of any single stem already
    selected. Otherwise it needs strong evidence from texts that are not near-duplicates, as is the
    case for co-occurring insults.
    """
    clean_counts = Counter()
    toxic_texts = defaultdict(set)
    for stem, n_clean, draws in stem_counts:
        clean_counts[stem] += n_clean
        toxic_texts[stem].update(np.frombuffer(draws, np.int64).tolist())

    def g_statistic(stem: str, n_excluded: int = 0) -> float:
        n_toxic = len(toxic_texts[stem]) - n_excluded
        cells = ((n_toxic, toxic_rate), (clean_counts[stem], 1 - toxic_rate))
        total = n_toxic + clean_counts[stem]
        if n_toxic <= total * (1 + toxic_rate) / 2:
            return 0.0
        return 2 * sum(
            observed * math.log(observed / (total * base_rate))
            for observed, base_rate in cells
            if observed
        )

    ranked = sorted(
        toxic_texts, key=lambda stem: (-g_statistic(stem), -len(stem), stem)
    )
    strong_threshold = strong_evidence_threshold(map(g_statistic, ranked))
    strong_stems = {
        stem: toxic_texts[stem]
        for stem in ranked
        if g_statistic(stem) >= strong_threshold
    }

    def are_near_duplicates(text_ids: set) -> bool:
        similar_sets = (
            other
            for other in strong_stems.values()
            if len(text_ids & other) >= 0.8 * len(text_ids | other)
        )
        return (
            len(list(islice(similar_sets, NEAR_DUPLICATE_STEMS)))
            == NEAR_DUPLICATE_STEMS
        )

    selected = {}
    for stem in ranked:
        max_overlap = max(
            (len(toxic_texts[stem] & toxic_texts[other]) for other in selected),
            default=0,
        )
        is_prefix_free = not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        )
        is_independent = g_statistic(stem, max_overlap) >= MIN_EVIDENCE
        if is_prefix_free and (
            is_independent
            or (stem in strong_stems and not are_near_duplicates(toxic_texts[stem]))
        ):
            selected[stem] = g_statistic(stem)
        if len(selected) >= max_stems:
            break
    return selected
