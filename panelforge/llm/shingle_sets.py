"""Word shingle sets for documents, pruned to what a Jaccard join needs.

A shingle unique to one document only contributes to that set's size. After one document frequency
pass over the corpus, only shared shingles are kept, rarest first, and only for documents with enough
of them to reach the threshold. On a typical corpus this prunes about 90% of the data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelforge.llm.arrays import (
    GOLDEN_RATIO_64,
    fingerprints,
    mix64,
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_ragged,
    pack_rows,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.key_counts import KEY_COUNTS_SCHEMA, KeyCounter, unpack_key_totals
from panelforge.llm.tasks import (
    group_docs_by_block,
    repartition_and_group,
    map_cogroups,
    map_groups,
    split_text_batch,
)
from panelforge.llm.words import word_hashes

SHINGLE_SETS_SCHEMA = """doc_id long, size long, fingerprint binary, cohort long, shared binary,
    prefix_frequencies binary"""

# Soft limits on the number of sets and shingles per cohort.
COHORT_SETS = 1024
COHORT_SHINGLES = 2**20


class BlockSets(NamedTuple):
    """A block's sets, stored as a ragged array of indices into its sorted distinct shingles."""

    shingles: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: tuple[int, int]
) -> DataFrame:
    """Return one row per document with its set ``size``. Join candidates also have:

    - ``fingerprint``: equal for identical sets, and null for non-candidates;
    - ``shared``: the hashes of the shared shingles, in ascending order of document frequency;
    - ``prefix_frequencies``: the document frequencies of the shared shingles in the prefix;
    - ``cohort``: a blocking key that near-duplicates are likely to share.
    """
    blocks, block_count = group_docs_by_block(select_id_and_text(docs))
    counter = KeyCounter(block_count, np.uint32)

    def count_shingles(block):
        sets = _build_block_sets(block, width)
        yield counter.report(
            block["block"][0].as_py(), sets.shingles, np.bincount(sets.entries)
        )

    def prune_sets(block, global_counts):
        sets = _build_block_sets(block, width)
        frequencies = unpack_key_totals(global_counts, len(sets.shingles), usual=1)
        yield _build_shingle_set_rows(block["doc_id"], sets, frequencies, threshold)

    global_counts = counter.answers(
        map_groups(blocks, count_shingles, KEY_COUNTS_SCHEMA), usual=1
    )
    return map_cogroups(
        blocks,
        repartition_and_group(global_counts, "block"),
        prune_sets,
        SHINGLE_SETS_SCHEMA,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes of all texts and the shingle count per text."""
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    # Zero-pad each text so that a non-empty one with fewer than ``width`` words yields one shingle.
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += padded[step:]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return (
        mix64(
            hashes[concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts)]
        ),
        counts,
    )


def _build_block_sets(block: pa.RecordBatch, width: int) -> BlockSets:
    hashed_chunks = [
        shingle_hashes(chunk["text"], width) for chunk in split_text_batch(block)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_chunks))
    shingles, shingle_ids = np.unique(hashes, return_inverse=True)
    entries = np.sort(
        offsets_to_row_indices(lengths_to_offsets(counts)) << 32 | shingle_ids
    )
    entries = entries[run_start_mask(entries)]
    offsets = np.searchsorted(entries, np.arange(len(block) + 1) << 32)
    return BlockSets(shingles, entries & 0xFFFFFFFF, offsets)


def _build_shingle_set_rows(
    doc_ids: pa.Array,
    sets: BlockSets,
    frequencies: np.ndarray,
    threshold: tuple[int, int],
) -> dict:
    hashes = sets.shingles[sets.entries]
    frequency = frequencies[sets.entries]
    sizes = np.diff(sets.offsets)
    set_fingerprints = fingerprints(hashes, sets.offsets)
    min_overlap = np.maximum(-(-sizes * threshold[0] // threshold[1]), 1)
    n_shared = row_sums(frequency > 1, sets.offsets)
    is_candidate = (n_shared >= min_overlap) & column_to_numpy(doc_ids.is_valid())

    set_ids = offsets_to_row_indices(sets.offsets)
    shared_idx = np.flatnonzero((frequency > 1) & is_candidate[set_ids])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_idx = shared_idx[np.lexsort([frequency[shared_idx], set_ids[shared_idx]])]
    hashes = hashes[shared_idx]
    frequency = frequency[shared_idx]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate

    starts = offsets[:-1][is_candidate]
    blocking_key, key_frequency = _select_representative_shingles(
        hashes, frequency, starts, starts + prefix_lengths[is_candidate] - 1
    )
    capacity = np.clip(
        COHORT_SHINGLES >> np.frexp(sizes[is_candidate])[1], 1, COHORT_SETS
    )
    cohort = np.zeros(len(sizes), np.uint64)
    cohort[is_candidate] = blocking_key + set_fingerprints[is_candidate, 0] % (
        -(-key_frequency // capacity)
    ).astype(np.uint64)
    return {
        "doc_id": doc_ids,
        "size": sizes,
        "fingerprint": pc.if_else(is_candidate, pack_rows(set_fingerprints), None),
        "cohort": cohort.view(np.int64),
        "shared": pack_ragged(hashes, offsets),
        "prefix_frequencies": pack_ragged(
            frequency[concat_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        ),
    }


def _select_representative_shingles(
    hashes: np.ndarray,
    frequency: np.ndarray,
    starts: np.ndarray,
    prefix_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's minimum hash among shingles about as frequent as its last prefix shingle.

    This excludes a near-duplicate's own edits, which are rarer, and boilerplate, which is more common.
    The shingle's frequency is also returned, as an upper bound on the number of sets that can select it.
    """
    lengths = np.diff(starts, append=len(hashes))
    reference_frequency = np.repeat(frequency[prefix_ends], lengths)
    is_eligible = (reference_frequency < 2 * frequency) & (
        2 * frequency <= 3 * reference_frequency
    )
    min_hashes = np.minimum.reduceat(
        np.where(is_eligible, hashes, np.iinfo(np.uint64).max), starts
    )
    return min_hashes, frequency[hashes == np.repeat(min_hashes, lengths)]
