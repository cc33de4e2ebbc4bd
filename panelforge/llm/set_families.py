"""Families of highly similar sets, delta-encoded against a single *anchor* set.

Each member is stored as the shingles it adds to and removes from its anchor. The overlap of two
members is then the overlap of their anchors, adjusted by those small deltas.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelforge.llm.arrays import offsets_to_row_indices, row_sums

CHANGE_DTYPE = np.dtype([("shingle", "<u8"), ("member", "<i4"), ("sign", "i1")])

# Maximum number of changed shingles per matrix multiplication.
PRODUCT_WIDTH = 2048


class SetFamily(NamedTuple):
    """The anchor's sorted shingles, and the changes of ``count`` members, sorted by shingle."""

    anchor: np.ndarray
    changes: np.ndarray
    count: int


def cluster_into_families(
    shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, SetFamily]]:
    """Cluster sets greedily and yield (member indices, family) pairs.

    The medoid of the unassigned sets becomes an anchor, and all unassigned sets with Jaccard
    similarity >= 0.5 to it join its family. Clustering affects only the join's cost, not its result.
    """
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    set_ids = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    unassigned = np.ones(len(sizes), bool)
    while unassigned.any():
        shingle_counts = np.bincount(shingle_ids, unassigned[set_ids])
        centrality = row_sums(
            2 * shingle_counts[shingle_ids] - unassigned.sum(), offsets
        )
        anchor = np.sort(
            shingle_ids[set_ids == np.where(unassigned, centrality, -np.inf).argmax()]
        )
        anchor_lookup = np.full(len(vocabulary), -1)
        anchor_lookup[anchor] = np.arange(len(anchor))
        anchor_pos = anchor_lookup[shingle_ids]
        is_member = unassigned & (
            3 * row_sums(anchor_pos >= 0, offsets) >= sizes + len(anchor)
        )
        unassigned &= ~is_member

        member_ids = (np.cumsum(is_member) - 1)[set_ids]
        is_added = is_member[set_ids] & (anchor_pos < 0)
        is_retained = is_member[set_ids] & (anchor_pos >= 0)
        is_removed = np.ones((is_member.sum(), len(anchor)), bool)
        is_removed[member_ids[is_retained], anchor_pos[is_retained]] = False
        removed_member_ids, removed_pos = np.nonzero(is_removed)

        changes = np.empty(is_added.sum() + len(removed_pos), CHANGE_DTYPE)
        changes["shingle"] = np.concatenate(
            [shingles[is_added], vocabulary[anchor[removed_pos]]]
        )
        changes["member"] = np.concatenate([member_ids[is_added], removed_member_ids])
        changes["sign"] = np.repeat([1, -1], [is_added.sum(), len(removed_pos)])
        sorted_changes = changes[np.argsort(changes["shingle"], kind="stable")]
        yield np.flatnonzero(is_member), SetFamily(
            vocabulary[anchor], sorted_changes, len(is_removed)
        )


def intersection_sizes(left: SetFamily, right: SetFamily) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right members."""
    anchor_overlap = _isin_sorted(left.anchor, right.anchor).sum()
    left_anchor_overlaps = anchor_overlap + _overlap_deltas(right, left.anchor)
    overlaps = left_anchor_overlaps + _overlap_deltas(left, right.anchor)[:, None]
    # Shingles changed by both members need a cross term on top of the two deltas above.
    changed_in_both = np.intersect1d(left.changes["shingle"], right.changes["shingle"])
    for start in range(0, len(changed_in_both), PRODUCT_WIDTH):
        shingles = changed_in_both[start : start + PRODUCT_WIDTH]
        overlaps += (
            _build_sign_matrix(left, shingles) @ _build_sign_matrix(right, shingles).T
        ).astype(np.int64)
    return overlaps


def _isin_sorted(sorted_shingles: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return (
        sorted_shingles.take(np.searchsorted(sorted_shingles, shingles), mode="clip")
        == shingles
    )


def _overlap_deltas(family: SetFamily, other: np.ndarray) -> np.ndarray:
    """Return each member's overlap with ``other`` minus the anchor's overlap with it."""
    changes = family.changes[_isin_sorted(other, family.changes["shingle"])]
    return np.bincount(changes["member"], changes["sign"], family.count).astype(
        np.int64
    )


def _build_sign_matrix(family: SetFamily, shingles: np.ndarray) -> np.ndarray:
    changes = family.changes[_isin_sorted(shingles, family.changes["shingle"])]
    signs = np.zeros((family.count, len(shingles)), np.float32)
    signs[changes["member"], np.searchsorted(shingles, changes["shingle"])] = changes[
        "sign"
    ]
    return signs
