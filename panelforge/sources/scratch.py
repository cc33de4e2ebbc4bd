"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources import files

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelforge-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder, deleted when the active scope or else the application exits."""
    folder = files.join(
        get_scratch_root(spark), f"panelforge-{label}-{uuid.uuid4().hex}"
    )
    cleanup = files.make_temporary_folder(spark, folder)
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit. DataFrames reading them must not outlive it."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    Parquet is preferred to ``checkpoint()`` because downstream reads get column pruning, predicate
    pushdown and row counts from the footers.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.parquet(folder, mode="append", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(folder)
