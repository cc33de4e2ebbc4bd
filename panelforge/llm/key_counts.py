"""Corpus-wide counts of hashed keys, joined back to the documents without a broadcast.

Documents are partitioned into *blocks*. Each block sends its sorted distinct keys and their partial
counts to the *buckets* that own those keys. Each bucket sums the counts and returns the totals to
the blocks. Pre-aggregation limits skew: even a hot key contributes only one entry per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
)
from panelforge.llm.tasks import repartition_and_group, map_groups

KEY_COUNTS_SCHEMA = "block int, bucket int, first long, keys binary, counts binary"


@dataclass(frozen=True)
class KeyCounter:
    """Distributed counter for 64-bit hashes, bucketed by their high bits.

    With ``sent_as=np.uint32``, only the low 32 bits of each key are shuffled. This halves the
    shuffle size, but collisions inflate a few totals in ten thousand, consistently across blocks.
    """

    buckets: int
    sent_as: type = np.uint64

    def report(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        """Build a block's ``KEY_COUNTS_SCHEMA`` rows from its sorted distinct keys and counts."""
        bucket_ids = (keys >> 32) * self.buckets >> 32
        starts = np.flatnonzero(run_start_mask(bucket_ids))
        offsets = np.append(starts, len(keys))
        return {
            "block": np.full(len(starts), block_id),
            "bucket": bucket_ids[starts],
            "first": starts,
            "keys": pack_ragged(keys.astype(self.sent_as), offsets),
            "counts": pack_ragged(counts.astype(np.uint32), offsets),
        }

    def totals(self, partial_counts: DataFrame) -> DataFrame:
        """Return each ``key`` with its corpus-wide ``total``, omitting zero totals."""

        def aggregate_bucket(bucket):
            keys, totals, _ = self._add_up(bucket)
            yield {
                "key": keys[totals > 0].astype(np.int64),
                "total": totals[totals > 0],
            }

        return map_groups(
            repartition_and_group(partial_counts, "bucket"),
            aggregate_bucket,
            "key long, total long",
        )

    def answers(self, partial_counts: DataFrame, usual: int) -> DataFrame:
        """Return the key totals for each ``block``, omitting those equal to the default ``usual``."""

        def compute_block_totals(bucket):
            _, totals, key_indices = self._add_up(bucket)
            totals = totals[key_indices]
            offsets = unpack_ragged(bucket["counts"], np.uint32)[1]
            positions = concat_ranges(
                column_to_numpy(bucket["first"]), np.diff(offsets)
            ).astype(np.uint32)
            is_non_default = totals != usual
            offsets = lengths_to_offsets(is_non_default)[offsets]
            yield {
                "block": bucket["block"],
                "places": pack_ragged(positions[is_non_default], offsets),
                "totals": pack_ragged(totals[is_non_default], offsets),
            }

        schema = "block int, places binary, totals binary"
        return map_groups(
            repartition_and_group(partial_counts, "bucket"),
            compute_block_totals,
            schema,
        )

    def _add_up(
        self, bucket: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, key_indices = np.unique(
            unpack_ragged(bucket["keys"], self.sent_as)[0], return_inverse=True
        )
        totals = np.bincount(key_indices, unpack_ragged(bucket["counts"], np.uint32)[0])
        return keys, totals.astype(np.int64), key_indices


def unpack_key_totals(
    block_totals: pa.RecordBatch, key_count: int, usual: int
) -> np.ndarray:
    """Return a block's key totals in the original key order, filling omitted ones with ``usual``."""
    totals = np.full(key_count, usual, np.int64)
    totals[unpack_ragged(block_totals["places"], np.uint32)[0]] = unpack_ragged(
        block_totals["totals"], np.int64
    )[0]
    return totals
