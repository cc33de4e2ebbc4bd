"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from panelforge import limits
from panelforge.sources.scratch import materialize

# Maximum number of hot keys to salt, which bounds the size of the broadcast key list. Any other
# key holds less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

ROW_OVERHEAD_BYTES = 24
FIELD_BYTES = 8


def estimate_row_bytes(num_columns: int) -> int:
    """Estimate the size in bytes of a broadcast row with ``num_columns`` fixed-width columns."""
    return ROW_OVERHEAD_BYTES + FIELD_BYTES * num_columns


def fits_broadcast(df: DataFrame) -> bool:
    """Check, in one pass, that a table has only atomic columns and fits the broadcast limit."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        return False
    row_bytes = lit(estimate_row_bytes(len(df.columns))).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    table_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return table_bytes <= limits.BROADCAST_BYTES.of(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys, using a broadcast if it fits and salting if not.

    ``lookup_df`` is evaluated twice, so materialize it first if it is expensive. Hot keys are
    detected in ``df``, or in ``key_source`` if the same keys are cheaper to read from there.
    """
    return make_lookup_join(lookup_df, on, key_source)(df)


def make_lookup_join(
    lookup_df: DataFrame, on: Sequence[str], key_source: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` function, checking the lookup table's size only once."""
    if fits_broadcast(lookup_df):
        return lambda df: df.join(broadcast(lookup_df), list(on), "left")
    return lambda df: salted_join(df, lookup_df, on, "left", key_source)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    key_source: DataFrame | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Run a many-to-one shuffle join, salting each hot key of ``left_df`` by its row count.

    ``how`` is ``inner`` or ``left``. Only hot-key rows of ``right_df`` are replicated, once per
    salt. To reuse precomputed key counts, pass them as ``key_source`` and ``count_column``.
    """
    on = list(on)
    hot_keys_df = _find_hot_keys(
        left_df if key_source is None else key_source, on, count_column
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.hint("merge"), on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Use null-safe equality: null never matches in the final join, but can be the hottest key.
        broadcast_keys_df = broadcast(
            hot_keys_df.toDF(*[f"_hot_{key}" for key in on], "_salts")
        )
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in on]
        return df.join(broadcast_keys_df, join_condition, "left").select(
            *df.columns, salt.alias("_salt")
        )

    num_salts = coalesce("_salts", lit(1))
    # Include the partition id to spread duplicate rows, which would otherwise get the same hash.
    left_df = add_salt(
        left_df, pmod(xxhash64(spark_partition_id(), *left_df.columns), num_salts)
    )
    right_df = add_salt(right_df, explode(sequence(lit(0), num_salts - 1)))
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, on: list[str], count_column: str | None) -> DataFrame:
    rows_per_task = limits.TASK_ROWS.of(df.sparkSession)
    rows_per_key = F.sum(count_column) if count_column else count("*")
    salt_counts_df = df.groupBy(*on).agg(
        ceil(rows_per_key / rows_per_task).alias("_salts")
    )
    hot_keys_df = (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(hot_keys_df, "hot-keys")
