"""What the micro-batches of a stream stored, kept in few runs by levelled merging.

Run k of level L covers the batches from k * FANOUT**L on, FANOUT**L of them.  A batch
writes a run of level 0; when it completes a run of a higher level, that one is merged
from FANOUT runs below it.  Anything read then comes from a few runs instead of one for
each batch.  Which runs exist follows from the batch number alone, so a batch that is
replayed writes the same runs again, and never reads its own or later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.store import committed, folder_names

FANOUT = 8


class BatchRuns:
    """Stored results of micro-batches; ``merge`` folds the rows of several into those of one."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 fanout: int = FANOUT):
        self.spark, self.folder, self.schema, self.merge, self.fanout = spark, folder, schema, merge, fanout

    def _path(self, level: int, run: int) -> str:
        return f"{self.folder}/level={level}/run={run}"

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        # A stream may skip the number of a batch without rows.
        paths = [p for p in (self._path(*r) for r in runs) if committed(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)  # known to be empty, so joins with it cost nothing
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store what a batch brings, and merge the runs that it completes; returns the batch's rows as stored."""
        rows.write.mode("overwrite").parquet(self._path(0, batch_id))
        level, size = 1, self.fanout
        while batch_id + 1 >= size:
            last = (batch_id + 1) // size - 1
            if not committed(self.spark, self._path(level, last)):
                below = [(level - 1, last * self.fanout + i) for i in range(self.fanout)]
                self.merge(self._read(below)).write.mode("overwrite").parquet(self._path(level, last))
            level, size = level + 1, size * self.fanout
        return self._read([(0, batch_id)])

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """The fewest runs that cover all earlier batches, as (level, run)."""
        found, level = [], 0
        while batch_id:
            batch_id, left = divmod(batch_id, self.fanout)
            found += [(level, batch_id * self.fanout + i) for i in range(left)]
            level += 1
        return found

    def before(self, batch_id: int) -> DataFrame:
        """The stored rows of all earlier batches."""
        return self._read(self.runs_before(batch_id))

    def all(self) -> DataFrame:
        """The stored rows of every batch so far."""
        batches = [int(name[4:]) for name in folder_names(self.spark, f"{self.folder}/level=0") if name.startswith("run=")]
        return self.before(max(batches, default=-1) + 1)
