"""Build a prefix index over a corpus's lines and filter it down to candidate matches.

Words are ordered by corpus frequency. Two lines can only match if their *prefixes* (their rarest
few words) share a word, and they pass the length and positional filters at that word. Each line
also has a bitmap with one bit toggled per word. The Hamming distance between two bitmaps is a lower
bound on the number of differing words, which prunes most false positives without fetching lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from panelforge.llm.arrays import (
    fingerprints,
    mix64,
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_ragged,
    pack_rows,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
    unpack_rows,
)
from panelforge.llm.set_bounds import max_match_size
from panelforge.llm.tasks import (
    GROUP_BYTES,
    VECTOR_PARTS_SCHEMA,
    group_count,
    repartition_and_group,
    map_batches,
    map_groups,
    map_texts,
    shuffle_partitions,
    sum_vectors,
    split_text_batch,
    split_vector,
)
from panelforge.llm.words import split_lines, word_hashes

# Words are hashed into 2^22 counters. Collisions overestimate a word's frequency, which can slow
# the search but not change its result: any word order is valid as long as all lines share it.
COUNTER_BITS = 22

# A 64-bit sort key packs the line's index in its chunk, the word's rarity class and the word hash.
LINE_BITS, RARITY_BITS, WORD_BITS = 14, 6, 44

BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")

ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), *[(name, "<i8") for name in BITMAP_COLUMNS]]
    + [(name, "<i4") for name in ("line", "word", "size", "reach")]
)
ENTRIES_SCHEMA = ", ".join(
    f"{name} {'long' if ENTRY_DTYPE[name] == '<i8' else 'int'}"
    for name in ENTRY_DTYPE.names
)

# A posting list is *crowded* (skewed) if one batch of lines adds this many entries, or if one of
# its entries has this many candidates of compatible size. Crowded lists pass through unfiltered.
CROWDED_IN_BATCH = 256
CROWDED_PARTNERS = 1024

PAIR_BATCH_SIZE = 250_000


def compute_word_rarity(docs: DataFrame) -> np.ndarray:
    """Return each counter's rarity class, which grows with the log of its count (0 is rarest)."""
    num_partitions = shuffle_partitions(docs.sparkSession)

    def count_words(batch):
        counts = np.zeros(2**COUNTER_BITS, np.int32)
        for chunk in split_text_batch(batch):
            np.add.at(
                counts, _counter_index(word_hashes(chunk["text"])[0]), np.int32(1)
            )
        yield split_vector(counts, num_partitions)

    counts = sum_vectors(
        map_batches(docs.select("text"), count_words, VECTOR_PARTS_SCHEMA),
        2**COUNTER_BITS,
    )
    return np.minimum(1.5 * np.log2(counts + 1), 2**RARITY_BITS - 1).astype(np.uint8)


def distinct_lines(docs: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Deduplicate lines by bag of words, keeping the first (``doc_id``, ``line``) of each.

    Each row also includes the line's size, bitmap and prefix.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(compute_word_rarity(docs))

    def compute_signatures(batch):
        lines, offsets = split_lines(batch["text"])
        doc_indices = offsets_to_row_indices(offsets)
        line_numbers = concat_ranges(0, np.diff(offsets))
        weights = column_to_numpy(pc.binary_length(lines)) + 128
        for rows in slice_by_weight(weights, 128 * 2**LINE_BITS):
            non_empty, columns = _compute_line_signatures(
                lines[rows], rarity.value, ratio
            )
            doc_ids = batch["doc_id"].take(doc_indices[rows][non_empty])
            yield {"doc_id": doc_ids, "line": line_numbers[rows][non_empty], **columns}

    schema = "fingerprint binary, doc_id long, line int, size int, bitmap binary, prefix binary"
    lines = map_texts(docs, compute_signatures, schema)
    first_occurrence = F.min(struct(*lines.columns[1:])).alias("first")
    return lines.groupBy("fingerprint").agg(first_occurrence).select("first.*")


def build_candidate_entries(lines: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Return entries that pass all filters against another entry or are in a crowded posting list.

    The result has the schema ``ENTRIES_SCHEMA``.
    """
    spark = lines.sparkSession
    num_words, num_lines = lines.agg(F.sum("size"), count("*")).first()
    estimated_entries = num_lines + (num_words or 0) * (ratio[1] - ratio[0]) // ratio[1]
    buckets = group_count(
        spark, estimated_entries * ENTRY_DTYPE.itemsize, 4 * GROUP_BYTES.of(spark)
    )
    build_postings = partial(_build_postings, ratio, buckets)
    postings = map_batches(
        lines, build_postings, "bucket int, entries binary, crowded binary"
    )
    return map_groups(
        repartition_and_group(postings, "bucket"),
        partial(_filter_bucket_entries, ratio),
        ENTRIES_SCHEMA,
    )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - COUNTER_BITS)).view(np.int64)


def _compute_line_signatures(
    lines: pa.Array, rarity: np.ndarray, ratio: tuple[int, int]
) -> tuple[np.ndarray, dict]:
    hashes, offsets = word_hashes(lines)
    non_empty = np.diff(offsets) > 0
    offsets = offsets[run_start_mask(offsets)]

    keys = (
        offsets_to_row_indices(offsets).view(np.uint64) << RARITY_BITS
        | rarity[_counter_index(hashes)]
    )
    keys = np.sort(keys << WORD_BITS | hashes >> (64 - WORD_BITS))
    keys = keys[run_start_mask(keys)]
    line_indices = (keys >> (64 - LINE_BITS)).view(np.int64)
    sizes = np.bincount(line_indices)
    prefix_lengths = sizes + (-sizes * ratio[0] // ratio[1]) + 1

    width = 64 * len(BITMAP_COLUMNS)
    bit_counts = np.zeros(len(sizes) * width, np.uint8)
    np.add.at(
        bit_counts,
        line_indices * width + (keys & (width - 1)).view(np.int64),
        np.uint8(1),
    )
    prefix_words = keys[
        concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)
    ].astype(np.uint32)
    return non_empty, {
        "fingerprint": pack_rows(fingerprints(hashes, offsets)),
        "size": sizes,
        "bitmap": pack_rows(np.packbits(bit_counts & 1).reshape(-1, width // 8)),
        "prefix": pack_ragged(prefix_words, lengths_to_offsets(prefix_lengths)),
    }


def _build_postings(
    ratio: tuple[int, int], buckets: int, lines: pa.RecordBatch
) -> Iterator[dict]:
    line_records = np.zeros(len(lines), ENTRY_DTYPE)
    for name in ("doc_id", "line", "size"):
        line_records[name] = column_to_numpy(lines[name])
    for name, bits in zip(BITMAP_COLUMNS, unpack_rows(lines["bitmap"], np.int64).T):
        line_records[name] = bits
    words, offsets = unpack_ragged(lines["prefix"], np.int32)

    # Salt crowded lists to avoid skew. One entry stays unsalted to flag the list in its own bucket.
    sorted_words = np.sort(words)
    hot_words = sorted_words[CROWDED_IN_BATCH:][
        sorted_words[CROWDED_IN_BATCH:] == sorted_words[:-CROWDED_IN_BATCH]
    ]
    crowded = np.isin(words, hot_words)
    bucket_keys = words.astype(np.int64)
    line_indices = offsets_to_row_indices(offsets)
    salted = np.delete(
        np.flatnonzero(crowded), np.unique(words[crowded], return_index=True)[1]
    )
    bucket_keys[salted] += (
        line_records["doc_id"][line_indices[salted]]
        + line_records["line"][line_indices[salted]]
    )
    bucket = (mix64(bucket_keys.view(np.uint64)) % buckets).astype(
        np.min_scalar_type(buckets)
    )

    order = np.argsort(bucket, kind="stable")
    entries = line_records.take(line_indices[order])
    entries["word"] = words[order]
    max_sizes = max_match_size(
        entries["size"].astype(np.int64),
        concat_ranges(0, np.diff(offsets))[order],
        ratio,
    )
    entries["reach"] = np.minimum(max_sizes, np.iinfo(np.int32).max)
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    bucket_offsets = np.append(starts, len(order))
    yield {
        "bucket": bucket[order[starts]],
        "entries": pack_ragged(entries, bucket_offsets),
        "crowded": pack_ragged(crowded[order], bucket_offsets),
    }


def _filter_bucket_entries(
    ratio: tuple[int, int], bucket: pa.RecordBatch
) -> Iterator[dict]:
    entries = unpack_ragged(bucket["entries"], ENTRY_DTYPE)[0]
    sort_keys = entries["word"].astype(np.int64) << 32 | entries["size"]
    order = np.argsort(sort_keys)
    entries, sort_keys = entries.take(order), sort_keys[order]
    sizes = entries["size"].astype(np.int64)
    max_sizes = entries["reach"].astype(np.int64)
    bitmaps = [entries[name].astype(np.uint64) for name in BITMAP_COLUMNS]

    next_indices = np.arange(1, len(entries) + 1)
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys - sizes + max_sizes, "right")
        - next_indices
    )
    list_ids = np.cumsum(run_start_mask(entries["word"]))
    crowded = unpack_ragged(bucket["crowded"], bool)[0][order] | (
        candidate_counts >= CROWDED_PARTNERS
    )
    keep_mask = np.isin(list_ids, list_ids[crowded])
    candidate_counts = np.maximum(candidate_counts, 0) * ~keep_mask

    for probes in slice_by_weight(candidate_counts, PAIR_BATCH_SIZE):
        small = np.repeat(next_indices[probes] - 1, candidate_counts[probes])
        large = concat_ranges(next_indices[probes], candidate_counts[probes])
        size_compatible = sizes[small] <= max_sizes[large]
        small, large = small[size_compatible], large[size_compatible]
        hamming_distance = sum(
            np.bitwise_count(b[small] ^ b[large]).astype(np.int64) for b in bitmaps
        )
        is_candidate = hamming_distance * sum(ratio) <= (ratio[1] - ratio[0]) * (
            sizes[small] + sizes[large]
        )
        keep_mask[small[is_candidate]] = keep_mask[large[is_candidate]] = True
    yield {name: entries[name][keep_mask] for name in ENTRY_DTYPE.names}
