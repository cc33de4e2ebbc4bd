"""Dealing work to tasks in portions of bounded size, and storing what lies between the steps."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelforge import limits
from panelforge.llm.arrays import (
    column_to_numpy,
    pack_ragged,
    slice_by_weight,
    unpack_ragged,
)
from panelforge.sources.scratch import create_scratch_folder, scratch_scope

# Bytes of text, or of what is made from them, that a task holds in memory as one group.
GROUP_BYTES = limits.Limit("spark.panelforge.groupBytes", 8 * 1024 * 1024)

# Bytes of text that are worked on at a time, few enough for the arrays to stay in the CPU's cache.
BATCH_BYTES = 1024 * 1024

# While a step is stored, its shuffle files are freed as it ends and its Arrow batches stay small.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}

# Takes a batch and yields results, each a mapping from the names of a schema to arrays.
Kernel = Callable[[pa.RecordBatch], Iterable[dict]]


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute a frame into the shared folder, and free the shuffle files that this took."""
    return _write(frame, create_scratch_folder(frame.sparkSession, purpose))


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step, whose first argument is a frame, store its result and drop its other tables."""

    @functools.wraps(step)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, step.__name__.strip("_"))
        with scratch_scope():
            return _write(step(frame, *arguments, **options), folder)

    return run


def _write(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    with ExitStack() as undo:
        for key, value in STEP_SETTINGS.items():
            if (before := spark.conf.get(key, None)) is None:
                undo.callback(spark.conf.unset, key)
            else:
                undo.callback(spark.conf.set, key, before)
            spark.conf.set(key, value)
        frame.write.parquet(folder, mode="append")
    return spark.read.schema(frame.schema).parquet(folder)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Deal a table over all cores if it is too small for its files to keep them busy."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    small = BATCH_BYTES < size < 4 * BATCH_BYTES * cores
    return frame.repartition(cores) if small else frame


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks after a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total: int | None, each: int) -> int:
    """Enough groups that each holds at most ``each`` of the total, equally many for all tasks."""
    tasks = shuffle_partitions(spark)
    return tasks * max(1, math.ceil((total or 0) / (tasks * each)))


def hash_group_id(groups: int, *keys: Column | str) -> Column:
    """A group number that depends on the keys alone."""
    return pmod(xxhash64(*keys), lit(groups)).cast("int")


def repartition_by_group(frame: DataFrame, group: str) -> DataFrame:
    """Shuffle numbered groups to the tasks in turn; hashing would load the tasks unevenly."""
    return frame.repartitionById(shuffle_partitions(frame.sparkSession), group)


def repartition_and_group(frame: DataFrame, group: str) -> GroupedData:
    """The numbered groups of a frame, dealt evenly."""
    return repartition_by_group(frame, group).groupBy(group)


def group_docs_by_block(docs: DataFrame) -> tuple[GroupedData, int]:
    """The documents grouped by ``block``, about ``GROUP_BYTES`` to each, and the blocks' number."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(octet_length("text").cast("long") + 32)).first()[0]
    blocks = group_count(spark, size, GROUP_BYTES.of(spark))
    return (
        repartition_and_group(
            docs.withColumn("block", hash_group_id(blocks, "doc_id", "text")), "block"
        ),
        blocks,
    )


def split_text_batch(
    batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes in the column, or else with one row."""
    for rows in slice_by_weight(
        column_to_numpy(pc.binary_length(batch[column])), limit
    ):
        yield batch[rows]


def map_batches(frame: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each Arrow batch of a frame."""
    layout = _ddl_to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            yield from _to_record_batches(kernel(batch), layout)
        # The worker outlives the task, and would hold on to its peak while the JVM needs the room.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)


def map_texts(
    frame: DataFrame,
    kernel: Kernel,
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel to ``text_portions`` of a frame."""

    def by_portion(batch):
        for portion in split_text_batch(batch, column, limit):
            yield from kernel(portion)

    return map_batches(frame, by_portion, schema)


def map_groups(groups: GroupedData, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each whole group. The caller sees to it that groups are bounded."""
    layout = _ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(kernel(pa.concat_batches(list(batches))), layout)

    return groups.applyInArrow(run, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    kernel: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each group on the left with its namesake on the right, maybe empty."""
    layout = _ddl_to_arrow_schema(schema)

    def run(*tables):
        sides = [
            pa.record_batch(
                [column.combine_chunks() for column in table.columns], table.schema
            )
            for table in tables
        ]
        results = kernel(*sides) if len(sides[0]) else []
        return pa.Table.from_batches(_to_record_batches(results, layout), layout)

    return left.cogroup(right).applyInArrow(lambda one, other: run(one, other), schema)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batches(
    results: Iterable[dict], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        batch = pa.record_batch(
            [pa.array(columns[f.name], f.type) for f in layout], layout
        )
        if len(batch):
            yield batch


VECTOR_PARTS_SCHEMA = "part int, places binary, values binary"


def split_vector(vector: np.ndarray, parts: int) -> dict:
    """A task's share of a long vector, without its zeros, cut into rows for ``sum_vectors``."""
    places = np.flatnonzero(vector)
    part, starts = np.unique(places * parts // len(vector), return_index=True)
    offsets = np.append(starts, len(places))
    return {
        "part": part,
        "places": pack_ragged(places.astype(np.uint32), offsets),
        "values": pack_ragged(vector[places].astype(np.float32), offsets),
    }


def sum_vectors(shares: DataFrame, size: int) -> np.ndarray:
    """Add up shares of a vector part by part on the executors, and fetch only the sum."""
    layout = _ddl_to_arrow_schema(VECTOR_PARTS_SCHEMA)

    def add(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            values = unpack_ragged(batch["values"], np.float32)[0].astype(np.float64)
            np.add.at(total, unpack_ragged(batch["places"], np.uint32)[0], values)
        return total

    def add_in_task(batches):
        return _to_record_batches([split_vector(add(batches), 1)], layout)

    return add(
        repartition_by_group(shares, "part")
        .mapInArrow(add_in_task, VECTOR_PARTS_SCHEMA)
        .toArrow()
        .to_batches()
    )
