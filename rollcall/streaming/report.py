"""Keep the hierarchy report current while candidate records stream in.

Every micro-batch is merged with what earlier ones stored for its candidates (see
:mod:`rollcall.streaming.candidate_state`): a later record replaces an earlier
one and its old score leaves every entity, exact repeats count once, records
equal in time but different drop the candidate, and a file published days
late is applied like any other (nothing is dropped for lateness).  A batch
writes its candidates and its changes of the score counts (see
:mod:`rollcall.streaming.runs`), and the report is rebuilt from the folded
counts, a table the size of schools times score values, with the static registry
tables; its years are replaced after every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.candidates import candidate_state, merge_states
from rollcall.plans import hierarchy as hier
from rollcall.plans.exam import ExamData
from rollcall.session import materialize
from rollcall.sources.reports import REPORT_SCHEMA
from rollcall.sources.store import folder_names, replace_years
from rollcall.streaming.candidate_state import DELTA_SCHEMA, fold_deltas, score_count_deltas
from rollcall.streaming.runs import BatchRuns
from rollcall.streaming.source import CANDIDATE_SCHEMA, candidate_stream, run_available


class StreamingHierarchyReport:
    """A restartable stream of candidate records folded into the hierarchy report."""

    def __init__(self, spark: SparkSession, source: str, tables_dir: str, work_dir: str,
                 max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
                 refresh_each_batch: bool = True):
        self.spark = spark
        self.source = source
        self.tables_dir = tables_dir
        state = candidate_state(spark.createDataFrame([], CANDIDATE_SCHEMA))
        self.states = BatchRuns(spark, os.path.join(work_dir, "states"), state.schema, merge_states)
        self.deltas = BatchRuns(spark, os.path.join(work_dir, "deltas"), DELTA_SCHEMA, fold_deltas)
        self.report_path = os.path.join(work_dir, "report")
        self.checkpoint = os.path.join(work_dir, "checkpoint")
        self.max_files = max_files_per_trigger
        self.file_glob = file_glob
        self.refresh = refresh_each_batch

    def counts(self) -> DataFrame:
        """Score counts of every record committed so far."""
        return fold_deltas(self.deltas.all())

    def report(self) -> DataFrame:
        """The report over every record committed so far, as the last batch stored it."""
        if self.refresh and self._stored_years():
            return self.spark.read.schema(REPORT_SCHEMA).parquet(self.report_path).select(*hier.REPORT_COLUMNS)
        return self._report()

    def _stored_years(self) -> list[int]:
        names = folder_names(self.spark, self.report_path)
        return [int(name[5:]) for name in names if name.startswith("year=") and name[5:].isdigit()]

    def _report(self) -> DataFrame:
        d = ExamData(self.spark, self.tables_dir)
        d.__dict__["counts"] = materialize(self.counts())
        return hier.hierarchy_report(d.expanded, d.years, d.labels)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrived = self.states.write(batch_id, candidate_state(batch))
        self.deltas.write(batch_id, score_count_deltas(self.states.before(batch_id), arrived))
        if self.refresh:
            replace_years(self._report(), self.report_path, years=self._stored_years())

    def run(self) -> None:
        stream = candidate_stream(self.spark, self.source, self.file_glob, self.max_files)
        run_available(stream.writeStream.foreachBatch(self._write_batch), self.checkpoint)
