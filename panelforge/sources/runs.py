"""An LSM-style keyed table whose amortized write cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelforge.sources import files
from panelforge.sources.tables import read_or_empty, create_small_df, write_parquet

# A new run is compacted with preceding runs that are at most this many times its size.
COMPACTION_FACTOR = 2


class Run(NamedTuple):
    """A numbered Parquet folder with the combined changes of consecutive batches."""

    first_batch: int
    last_batch: int
    rows: int
    number: int


@dataclass(frozen=True)
class RunTable:
    """A table that appends changes as *runs*; ``combine`` reduces their rows to one per key.

    Runs of similar size are compacted on write, which keeps the run count low and rewrites each row
    O(log n) times. A run is active once its commit marker is written, until another run covering
    its batches supersedes it; its folder is then reused. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        return self._combined(
            create_small_df(self.spark, [], self.schema.toDDL()), self.runs()
        )

    def append(self, batch_id: int, changes_df: DataFrame) -> bool:
        """Append a batch's changes exactly once. Return False if it was already committed."""
        runs = self.runs()
        if runs and batch_id <= runs[-1].last_batch:
            return False
        run_number = next(n for n in count() if n not in {run.number for run in runs})
        changes_df = changes_df.select(*self.schema.names).persist()
        try:
            row_count, to_compact = changes_df.count(), []
            while runs and runs[-1].rows <= COMPACTION_FACTOR * row_count:
                to_compact.append(runs.pop())
                row_count += to_compact[-1].rows
            run_df = write_parquet(
                self._combined(changes_df, to_compact), self._folder(run_number)
            )
        finally:
            changes_df.unpersist()
        marker = f"_batches-{to_compact[-1].first_batch if to_compact else batch_id}-{batch_id}-{run_df.count()}"
        files.touch(self.spark, files.join(self._folder(run_number), marker))
        return True

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        committed_runs = [
            Run(*map(int, marker.split("-")[1:]), int(name.removeprefix("run-")))
            for name in files.list_matching(self.spark, self.path, "run-*")
            for marker in files.list_matching(
                self.spark, files.join(self.path, name), "_batches-*"
            )
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: -run.last_batch):
            if not active_runs or run.last_batch < active_runs[0].first_batch:
                active_runs.insert(0, run)
        return active_runs

    def _folder(self, run_number: int) -> str:
        return files.join(self.path, f"run-{run_number}")

    def _combined(self, df: DataFrame, runs: list[Run]) -> DataFrame:
        folders = [self._folder(run.number) for run in runs]
        run_dfs = [read_or_empty(self.spark, folder, self.schema) for folder in folders]
        return self.combine(reduce(DataFrame.union, run_dfs, df)).select(
            *self.schema.names
        )
