"""Exact Jaccard self-join on word shingles, using set relations to prune comparisons.

Identical sets are deduplicated, and highly similar sets are clustered into families of bounded
size. Two kinds of skipping then apply (Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations
in Exact Set Similarity Join", 2017):

- In the inverted index of prefix shingles, each posting list is split into blocks of equal set
  size, sorted by position. A probe exits a block at the first entry that fails the positional
  filter.
- For each candidate pair of families, only the anchor sets are intersected. The intersection sizes
  of the other members are derived from their anchor's.

Finding connected components takes far fewer comparisons than counting links. Each family is first
compared only with its neighbour in each posting list, and pairs already known to share a component
are then skipped, so a cluster of near-duplicates takes linear time. Counting its links is quadratic
in the number of *distinct* texts; that work is distributed over tasks of bounded size, and the
document pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelforge import limits
from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_rows,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
    unpack_rows,
)
from panelforge.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    components_from_link_stats,
    assign_components,
    deduplicate_by_fingerprint,
)
from panelforge.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from panelforge.llm.set_bounds import threshold_to_ratio, max_match_size
from panelforge.llm.set_families import (
    CHANGE_DTYPE,
    SetFamily,
    cluster_into_families,
    intersection_sizes,
)
from panelforge.llm.shingle_sets import build_shingle_sets
from panelforge.llm.tasks import (
    GROUP_BYTES,
    Kernel,
    group_count,
    hash_group_id,
    repartition_and_group,
    map_batches,
    map_groups,
    store,
    stored_result,
)
from panelforge.operators.joins import salted_join

MEMBER_DTYPE = np.dtype(
    [("fingerprint", "<u8", 2), ("node", "<i8"), ("copies", "<i8"), ("size", "<i8")]
)

SIDES = ["left", "right"]

FAMILIES_SCHEMA = """family binary, count int, anchor binary, changes binary, members binary,
    nodes array<long>,
    shingle array<long>, frequency array<long>, size array<long>, reach array<long>"""


@stored_result
def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit
    hashes. Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component), ``n_links`` (the number of other documents directly
    linked to it) and ``kept`` (whether its id equals ``component_id``). Disabling ``count_links``
    omits ``n_links`` and leaves the other columns unchanged.

    A text shorter than ``shingle_words`` forms a single shingle, and long texts are not truncated.
    Rows with a null id, a null text or no words are never linked. The threshold is inclusive.
    Repeated rows are treated as duplicates; different texts with the same id are compared
    separately but may end up in one component. Empty input returns no rows. Other columns are
    ignored.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    ratio = threshold_to_ratio(threshold)
    sets = store(build_shingle_sets(docs, shingle_words, ratio), "sets")
    shingle_count = (
        sets.filter(col("fingerprint").isNotNull()).agg(F.sum("size")).first()[0]
    )
    buckets = group_count(
        docs.sparkSession, shingle_count, GROUP_BYTES.of(docs.sparkSession) // 8
    )

    distinct_sets = deduplicate_by_fingerprint(sets, "doc_id").withColumn(
        "bucket", hash_group_id(buckets, "cohort")
    )
    families = map_groups(
        repartition_and_group(distinct_sets, "bucket"),
        partial(_build_family_rows, ratio),
        FAMILIES_SCHEMA,
    )
    families = store(families, "families")
    self_pairs = families.filter(col("count") > 1).select("family", "family")
    unassigned = families.withColumn("component", lit(None).cast("long"))
    initial_pairs = _candidates(
        unassigned, buckets, _probe_index if count_links else _pair_adjacent_entries
    )
    initial_pairs = store(initial_pairs.union(self_pairs), "pairs")
    link_stats = _compared(initial_pairs, families, ratio)
    if not count_links:
        remaining_pairs = _candidates(
            _with_components(families, link_stats), buckets, _probe_index
        )
        remaining_pairs = store(
            remaining_pairs.join(initial_pairs, SIDES, "left_anti"), "pairs"
        )
        link_stats = link_stats.union(_compared(remaining_pairs, families, ratio))

    doc_fingerprints = sets.select(
        "doc_id", col("size").alias("n_shingles"), "fingerprint"
    )
    labelled = assign_components(
        doc_fingerprints,
        "doc_id",
        deduplicate_by_fingerprint(doc_fingerprints, "doc_id"),
        link_stats,
    )
    link_columns = ["n_links"] if count_links else []
    return labelled.select(
        "doc_id", "n_shingles", "component_id", *link_columns, "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by the lexicographically smallest text.
    Rows with a null id are always kept.
    """
    kept_ids = jaccard_join(docs, threshold, shingle_words, count_links=False).filter(
        "kept"
    )
    rows = docs.select(
        "doc_id", "text", struct(*alias_passthrough_columns(docs)).alias("row")
    )
    deduplicated = (
        rows.join(kept_ids.hint("merge"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", coalesce("text", lit(""))).alias("row"))
    )
    null_id_rows = rows.filter(col("doc_id").isNull()).drop("text")
    return (
        deduplicated.union(null_id_rows)
        .select("row.*")
        .select(*restore_passthrough_columns(docs))
    )


def _build_family_rows(ratio: tuple[int, int], sets: pa.RecordBatch) -> Iterator[dict]:
    sets = sets.sort_by([("cohort", "ascending"), ("fingerprint", "ascending")])
    members = np.empty(len(sets), MEMBER_DTYPE)
    members["fingerprint"] = unpack_rows(sets["fingerprint"], np.uint64)
    for name in ("node", "copies", "size"):
        members[name] = column_to_numpy(sets[name])
    shingles, offsets = unpack_ragged(sets["shared"], np.uint64)
    prefix_frequencies, prefix_offsets = unpack_ragged(
        sets["prefix_frequencies"], np.int64
    )
    n_shared = np.diff(offsets)
    n_prefix = np.diff(prefix_offsets)

    # Unshared shingles have the lowest frequency, so they occupy the first positions of a set.
    set_indices = offsets_to_row_indices(offsets)
    positions = concat_ranges(members["size"] - n_shared, n_shared)
    frequency = np.zeros(len(shingles), np.int64)
    frequency[concat_ranges(offsets[:-1], n_prefix)] = prefix_frequencies

    cohort_offsets = np.append(
        np.flatnonzero(run_start_mask(column_to_numpy(sets["cohort"]))), len(sets)
    )
    for start, stop in zip(cohort_offsets, cohort_offsets[1:]):
        cohort_shingles = shingles[offsets[start] : offsets[stop]]
        for member_indices, family in cluster_into_families(
            cohort_shingles, lengths_to_offsets(n_shared[start:stop])
        ):
            rows = start + member_indices
            shingle_indices = concat_ranges(offsets[rows], n_shared[rows])
            shingle_members = members[set_indices[shingle_indices]]
            max_sizes = max_match_size(
                shingle_members["size"], positions[shingle_indices], ratio
            )
            yield {
                "family": [members["fingerprint"][rows[0]].tobytes()],
                "count": [family.count],
                "anchor": [family.anchor.tobytes()],
                "changes": [family.changes.tobytes()],
                "members": [members[rows].tobytes()],
                "nodes": [members["node"][rows]],
                **_build_index_entries(
                    shingles[shingle_indices],
                    frequency[shingle_indices],
                    shingle_members,
                    max_sizes,
                ),
            }


def _build_index_entries(
    shingles: np.ndarray,
    frequency: np.ndarray,
    shingle_members: np.ndarray,
    max_sizes: np.ndarray,
) -> dict:
    """Return a family's prefix shingles that also occur outside it, with the loosest size bounds."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    entries = {
        "shingle": shingles[order[starts]].view(np.int64),
        "frequency": np.maximum.reduceat(frequency[order], starts),
        "size": np.minimum.reduceat(shingle_members["size"][order], starts),
        "reach": np.maximum.reduceat(max_sizes[order], starts),
    }
    occurs_outside = entries["frequency"] > np.add.reduceat(
        shingle_members["copies"][order], starts
    )
    return {name: [values[occurs_outside]] for name, values in entries.items()}


def _compared(
    pairs: DataFrame, families: DataFrame, ratio: tuple[int, int]
) -> DataFrame:
    """Verify materialised family pairs and return materialised ``LINK_STATS_SCHEMA`` rows.

    The joins are salted because one family may appear in a very large number of pairs.
    """
    joined = pairs
    for side in SIDES:
        payload = struct("anchor", "changes", "members").alias(f"{side}_family")
        family_payloads = families.select(col("family").alias(side), payload)
        joined = salted_join(joined, family_payloads, [side], "inner", key_source=pairs)
    return store(
        map_batches(joined, partial(_verify_pairs, ratio), LINK_STATS_SCHEMA), "tallies"
    )


def _with_components(families: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Add the ``component`` that all members of a family are known to share, or null if none."""
    members = families.select("family", explode("nodes").alias("node"))
    root = coalesce("root", "node")
    common_root = when(F.min(root) == F.max(root), F.min(root)).alias("component")
    family_components = (
        members.join(components_from_link_stats(link_stats), "node", "left")
        .groupBy("family")
        .agg(common_root)
    )
    return families.join(family_components, "family")


def _candidates(families: DataFrame, buckets: int, probe_fn: Kernel) -> DataFrame:
    """Probe the inverted index for distinct candidate family pairs, ordered as ``left <= right``."""
    entries = families.select(
        "family",
        "component",
        inline(arrays_zip("shingle", "frequency", "size", "reach")),
    )
    # Shard posting lists that may be too long for one task; each pair of shards is grouped once.
    n_shards = ceil(col("frequency") / limits.TASK_ROWS.of(families.sparkSession))
    shard = pmod(xxhash64("family"), n_shards)
    other_shard = col("other")
    postings = (
        entries.withColumn("other", explode(sequence(lit(0), n_shards - 1)))
        .withColumn(
            "list",
            xxhash64(
                "shingle", least(shard, other_shard), greatest(shard, other_shard)
            ),
        )
        .select("list", "family", "component", "size", "reach")
        .withColumn("bucket", hash_group_id(buckets, "list"))
    )
    pairs = map_groups(
        repartition_and_group(postings, "bucket"), probe_fn, "left binary, right binary"
    )
    return pairs.select(least(*SIDES), greatest(*SIDES)).toDF(*SIDES).distinct()


def _pair_adjacent_entries(entries: pa.RecordBatch) -> Iterator[dict]:
    """Pair each entry with the next in its posting list, if both satisfy the size bounds."""
    entries = entries.sort_by([("list", "ascending"), ("family", "ascending")])
    list_ids, sizes, max_sizes = (
        column_to_numpy(entries[name]) for name in ("list", "size", "reach")
    )
    is_candidate = (
        (list_ids[:-1] == list_ids[1:])
        & (sizes[:-1] <= max_sizes[1:])
        & (sizes[1:] <= max_sizes[:-1])
    )
    left = np.flatnonzero(is_candidate)
    yield {
        "left": entries["family"].take(left),
        "right": entries["family"].take(left + 1),
    }


def _probe_index(entries: pa.RecordBatch) -> Iterator[dict]:
    """Yield pairs in each posting list that satisfy the size bounds and share no known component."""
    component_codes = column_to_numpy(
        entries["component"].dictionary_encode().indices.fill_null(-1)
    )
    group_ids = np.where(component_codes < 0, ~np.arange(len(entries)), component_codes)
    _, first_rows, list_indices = np.unique(
        column_to_numpy(entries["list"]), return_index=True, return_inverse=True
    )
    in_mixed_list = (
        np.bincount(list_indices, group_ids != group_ids[first_rows][list_indices])[
            list_indices
        ]
        > 0
    )
    if not in_mixed_list.any():
        return
    entries, group_ids = entries.filter(in_mixed_list), group_ids[in_mixed_list]
    for pair_indices in generate_candidate_pairs(
        *[column_to_numpy(entries[name]) for name in ("list", "size", "reach")]
    ):
        is_cross_group = group_ids[pair_indices[0]] != group_ids[pair_indices[1]]
        yield {
            side: entries["family"].take(rows[is_cross_group])
            for side, rows in zip(SIDES, pair_indices)
        }


def generate_candidate_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray, limit: int = 500_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a posting list and satisfy each other's size bound.

    Within a block of equal sizes, the maximum match size decreases as the position increases, so a
    probe uses binary search to find the last passing entry and skips the rest.
    """
    order = np.lexsort([-max_sizes, sizes, list_ids])
    list_ids = np.cumsum(run_start_mask(list_ids[order]))
    sizes = sizes[order]
    max_sizes = max_sizes[order]
    max_sizes = np.minimum(max_sizes, sizes.max())
    is_block_start = run_start_mask(list_ids, sizes)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    position_keys = (block_ids << 32) - max_sizes

    size_keys = (list_ids << 32 | sizes)[block_starts]
    block_counts = np.maximum(
        np.searchsorted(size_keys, list_ids << 32 | max_sizes, "right") - block_ids, 0
    )
    for probe_slice in slice_by_weight(block_counts, limit):
        probe_indices = np.repeat(
            np.arange(probe_slice.start, probe_slice.stop), block_counts[probe_slice]
        )
        probed_blocks = concat_ranges(block_ids[probe_slice], block_counts[probe_slice])
        match_starts = np.maximum(block_starts[probed_blocks], probe_indices + 1)
        match_stops = np.searchsorted(
            position_keys, (probed_blocks << 32) - sizes[probe_indices], "right"
        )
        match_counts = np.maximum(match_stops - match_starts, 0)
        for chunk in slice_by_weight(match_counts, limit):
            match_indices = concat_ranges(match_starts[chunk], match_counts[chunk])
            yield order[np.repeat(probe_indices[chunk], match_counts[chunk])], order[
                match_indices
            ]


def _verify_pairs(ratio: tuple[int, int], pairs: pa.RecordBatch) -> Iterator[dict]:
    for serialized_pair in zip(pairs["left_family"], pairs["right_family"]):
        (left, left_members), (right, right_members) = map(
            _deserialize_family, serialized_pair
        )
        intersection = intersection_sizes(left, right)
        union = left_members["size"][:, None] + right_members["size"] - intersection
        is_linked = ratio[1] * intersection >= ratio[0] * union
        if np.array_equal(left_members, right_members):
            members = left_members
            is_linked = np.triu(is_linked, 1)
        else:
            members = np.concatenate([left_members, right_members])
        if is_linked.any():
            accumulator = LinkAccumulator(
                pack_rows(members["fingerprint"]), members["node"], members["copies"]
            )
            indices = np.arange(len(members))
            accumulator.add(indices[: left.count], indices[-right.count :], is_linked)
            yield accumulator.result()


def _deserialize_family(stored: pa.StructScalar) -> tuple[SetFamily, np.ndarray]:
    anchor, changes, members = (
        np.frombuffer(stored[name].as_py(), dtype)
        for name, dtype in (
            ("anchor", np.uint64),
            ("changes", CHANGE_DTYPE),
            ("members", MEMBER_DTYPE),
        )
    )
    return SetFamily(anchor, changes, len(members)), members
