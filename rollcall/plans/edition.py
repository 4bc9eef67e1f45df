"""Write an edition's tables: cleaned inputs, side outputs and reports.

Every table is written under one output folder, partitioned by year; a run
replaces only the years it has rows for, so rerunning a year gives the same
tables and leaves other years alone.

    registry_schools/       typed schools (first line per code)
    registry_quarantine/    bad-code and repeated-code lines
    school_key_check/       codes listed on more than one line
    candidates/             clean candidates
    candidate_quarantine/   unnamed and conflicting records
    appeal_audit/           records whose appeal and final marks disagree
    displaced_schools/      schools whose corrected code another school is listed under
    orphan_schools/         corrected schools no candidate names (before pruning)
    schools/                the edition's school table with attendance
    hierarchy_report/       the report (Parquet) and hierarchy_report_json/
    regional_report/        the regional report
    safe_report/            results without figures that give away a pupil's score
    place_pages/            one JSON object for each place, linked to parent and children (gzip)
    score_conversion/       scores of every edition on the scale of the latest
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import candidates as cand
from rollcall.operators import registry as reg
from rollcall.operators import schools as sch
from rollcall.plans import disclosure, fairness, pages
from rollcall.plans import hierarchy as hier
from rollcall.plans import regional as regi
from rollcall.plans.exam import ExamData
from rollcall.sources import reports
from rollcall.sources.store import replace_years


class Edition:
    """Writers for the tables of one tables folder, into ``out``."""

    def __init__(self, data: ExamData, out: str):
        self.data = data
        self.out = out
        self.spark: SparkSession = data.spark
        self.written: dict[str, DataFrame] = {}  # the tables written by this run, read back

    @cached_property
    def years(self) -> list[int]:
        """The years with candidates, one small row each."""
        return self._years_of(self.data.years)

    @staticmethod
    def _years_of(table: DataFrame) -> list[int]:
        return [row["year"] for row in table.select("year").distinct().collect()]

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _write(self, name: str, df: DataFrame, years: list[int] | None = None) -> DataFrame:
        """Replace the years of ``df``, and ``years``, in table ``name``; read the table back
        (with the frame's schema, so an empty side output reads as empty)."""
        replace_years(df, self.path(name), years=self.years if years is None else years)
        self.written[name] = self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)
        return self.written[name]

    def load_registry(self) -> DataFrame:
        """Schools, with the rejected lines and repeated codes beside them."""
        d = self.data
        years = self._years_of(d.registry)
        self._write("registry_quarantine", reg.quarantine_registry(d.registry), years)
        self._write("school_key_check", reg.check_school_keys(d.registry), years)
        return self._write("registry_schools", d.registry_schools, years)

    def load_candidates(self) -> DataFrame:
        """Clean candidates, with the quarantine and the appeal audit beside them.

        The latest record of each candidate is written once and read by the clean
        table and the quarantine, instead of aggregating the records for both.
        Every later report starts from the clean table as it is written.
        """
        d = self.data.with_stored_state()
        years = self._years_of(d.latest_records)
        self._write("candidate_quarantine",
                    cand.quarantine_candidates(d.raw_candidates, cand.conflicting_in_latest(d.latest_records)), years)
        self._write("appeal_audit", cand.audit_appeals(d.raw_candidates), years)
        table = self._write("candidates", cand.clean_from_latest(d.latest_records), years)
        d.with_clean(table.where(F.col("year").isin(years)))  # the table may hold years of earlier runs
        return table

    def ingest_year(self) -> DataFrame:
        """Schools and candidates of the edition, with the checks made before pruning."""
        d = self.data.with_stored_registry()
        self.load_registry()
        self.load_candidates()
        self._write("displaced_schools", sch.find_displaced_schools(
            sch.remap_school_codes(d.registry_schools, d.code_mapping)))
        self._write("orphan_schools",
                    sch.find_orphan_schools(d.corrected_schools, d.attendance))
        return self._write("schools", d.schools)

    def hierarchy_report(self) -> DataFrame:
        """The report as a Parquet table and as JSON lines by year."""
        d = self.data
        report = self._write("hierarchy_report",
                             hier.hierarchy_report(d.expanded, d.years, d.labels))
        reports.export_report(report, self.path("hierarchy_report_json"))
        return report

    def regional_report(self) -> DataFrame:
        d = self.data
        return self._write("regional_report", regi.regional_report(
            d.counts, d.schools, d.years, d.counties, d.capital_county))

    def safe_report(self) -> DataFrame:
        """Hidden figures are null before anything is written."""
        return self._write("safe_report", disclosure.safe_report(self.data.counts, self.data.schools))

    def place_pages(self) -> str:
        """Write the page of every place, and return their folder."""
        d = self.data
        pages.export_pages(pages.place_pages(self.hierarchy_report(), pages.school_localities(d.enriched_counts)),
                           self.path("place_pages"), compression="gzip")
        return self.path("place_pages")

    def score_conversion(self) -> DataFrame:
        return self._write("score_conversion", fairness.score_conversion(self.data.counts))
