"""SparkSession creation and configuration for panelforge jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of shop-item pairs, so store it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The feature table alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With unusually many lags, prefer several small methods to one too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site takes longer than building the expression itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("panelforge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches in this thread's jobs by row count only, which suffices for numeric data.

    To enforce a byte limit, Spark recomputes the size of every column after each row, which takes
    longer than converting the row.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(ARROW_BATCH_BYTES_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(ARROW_BATCH_BYTES_KEY, previous_limit)


def run_in_parallel(spark: SparkSession, func: Callable, arguments: Sequence) -> list:
    """Call ``func`` on each argument in a separate thread so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=max(len(arguments), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
