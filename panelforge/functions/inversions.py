"""Counting of discordant pairs (inversions) between two columns within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> int:
    """Return the sum of ``weights[i] * weights[j]`` over all ``i < j`` with ``ranks[i] > ranks[j]``.

    The most significant differing bit determines the order of two ranks. For each bit, elements
    are grouped by their higher bits, and each element with the bit unset accumulates the weights
    of the preceding elements in its group that have it set.
    """
    inversion_weights = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        has_bit = ranks >> bit & 1 == 1
        is_group_start = np.diff(ranks >> bit + 1, prepend=-1) != 0
        prefix_sums = np.cumsum(weights * has_bit) - weights * has_bit
        inversion_weights += (
            prefix_sums - np.maximum.accumulate(prefix_sums * is_group_start)
        ) * ~has_bit
        order = np.argsort(has_bit, kind="stable")
        ranks = ranks[order]
        weights = weights[order]
        inversion_weights = inversion_weights[order]
    # Use Python integers to avoid overflow.
    return sum(map(mul, weights.tolist(), inversion_weights.tolist()))


def count_in_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the discordant pairs in one partition (``strip``) and aggregate its cells by y.

    In the output, x is the input y and y is the ``strip`` id. For each column ``pair``, the first
    output row holds the discordant pair count in ``found``.
    """
    if not (batches := list(batches)):
        return
    partition = pa.Table.from_batches(batches)
    for pair in pc.unique(partition["pair"]):
        cells = partition.filter(pc.equal(partition["pair"], pair))
        x, x_whole, y, y_whole, row_counts = (
            cells[name].to_numpy() for name in ("x", "x_whole", "y", "y_whole", "rows")
        )
        y_order = np.lexsort((y_whole, y))
        is_group_start = np.ones(len(cells), bool)
        y = y[y_order]
        y_whole = y_whole[y_order]
        row_counts = row_counts[y_order]
        is_group_start[1:] = (y[1:] != y[:-1]) | (y_whole[1:] != y_whole[:-1])
        # The sort is stable, so ties in x stay ordered by y and do not count as inversions.
        x_order = np.lexsort((x_whole[y_order], x[y_order]))
        num_discordant = count_weighted_inversions(
            np.cumsum(is_group_start)[x_order], row_counts[x_order]
        )

        num_groups = int(is_group_start.sum())
        count_type = pa.decimal128(38)
        yield pa.record_batch(
            {
                "pair": pa.repeat(pair, num_groups),
                "x": y[is_group_start],
                "x_whole": y_whole[is_group_start],
                "y": np.full(num_groups, cells["strip"][0].as_py(), np.float64),
                "y_whole": np.zeros(num_groups, np.int64),
                "rows": np.add.reduceat(row_counts, np.flatnonzero(is_group_start)),
                "found": pa.concat_arrays(
                    [
                        pa.array([num_discordant], count_type),
                        pa.nulls(num_groups - 1, count_type),
                    ]
                ),
            }
        )
