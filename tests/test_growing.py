"""Tests for histogram-based trees, which should match exact split search in a few passes each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from panelforge.columns import MONTH, TARGET
from panelforge.functions.batches import rebatch_to_tables


@pytest.fixture(scope="module")
def table(spark):
    """A synthetic feature table with a noisy target."""
    df = spark.range(6000).selectExpr(
        f"int(31 + id % 3) AS {MONTH}",
        "id AS item_id",
        "nullif(pmod(hash(id), 9), 3) AS a",
        "pmod(hash(id, 1), 40) AS b",
    )
    return df.withColumn(
        TARGET, expr("nvl(a, 5) * b / 64 + hash(item_id, 2) % 512 / 256")
    )


def test_rebatching_preserves_all_rows():
    batches = [pa.record_batch({"n": np.arange(size)}) for size in (3, 0, 9, 1)]
    tables = list(rebatch_to_tables(batches, 4))
    assert list(map(len, tables)) == [4, 4, 4, 1]
    assert pa.concat_tables(tables) == pa.Table.from_batches(batches)
