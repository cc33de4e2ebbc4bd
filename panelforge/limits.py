"""Size thresholds for choosing between small-table fast paths and fully distributed execution.

They affect only how a result is computed, never the result itself. Set them like any Spark config,
for example ``--conf spark.panelforge.broadcastBytes=268435456``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A numeric Spark session config with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast.
BROADCAST_BYTES = Limit("spark.panelforge.broadcastBytes", 64 * 1024 * 1024)

# Target rows per task. Keys with more rows than this are treated as skewed and split.
TASK_ROWS = Limit("spark.panelforge.taskRows", 2_000_000)

# Maximum rows to rank with a single window instead of by range partition.
SMALL_TABLE_ROWS = Limit("spark.panelforge.smallTableRows", 20_000)

# Maximum (shop, month) combinations for broadcasting shops and packing each item's sales into one
# row, which then has at most this many entries. The default covers 1000 shops for 3 years.
SHOP_MONTHS = Limit("spark.panelforge.shopMonths", 36_000)

# Maximum panel rows for writing the feature table as uncompressed CSV. Larger tables are gzipped.
PLAIN_CSV_ROWS = Limit("spark.panelforge.plainCsvRows", 1_000_000)

# Maximum nodes to load from a stored model. A fit with default settings has at most 511,000.
MODEL_NODES = Limit("spark.panelforge.modelNodes", 2_000_000)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that is a multiple of the core count and respects ``TASK_ROWS``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(num_rows / (cores * TASK_ROWS.of(spark))))
