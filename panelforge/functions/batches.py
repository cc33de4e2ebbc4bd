"""Rebatching of Arrow record batches within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Yield the input as tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: batch_size - num_rows])
            batch = batch[len(buffer[-1]) :]
            num_rows = num_rows + len(buffer[-1])
            if num_rows == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
