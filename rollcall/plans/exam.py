"""The shared cleaning pipeline of one tables folder, built lazily.

Every report starts from the same frames: clean candidates, their score
counts, the corrected school table and the hierarchy expansion.  Building them
once per job keeps each plan a single DataFrame, so Spark can reuse identical
exchanges inside it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollcall import conventions as C
from rollcall.operators import candidates as cand
from rollcall.operators import registry as reg
from rollcall.operators import schools as sch
from rollcall.operators.entities import (
    enrich_counts,
    entity_labels,
    expand_hierarchy,
    hierarchy_attributes,
)
from rollcall.session import materialize
from rollcall.sources.tables import Tables


class ExamData:
    """Input tables of a folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str, *,
                 raw_candidates: DataFrame | None = None,
                 capital_prefix: str = C.CAPITAL_PREFIX,
                 capital_county: str = C.CAPITAL_COUNTY):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._raw_candidates = raw_candidates
        self._state_is_stored = False
        self.capital_prefix = capital_prefix
        self.capital_county = capital_county

    @classmethod
    def from_frames(cls, spark: SparkSession, *, registry: DataFrame, candidates: DataFrame,
                    code_mapping: DataFrame, additions: DataFrame, counties: DataFrame,
                    selection: DataFrame | None = None, **conventions) -> "ExamData":
        """Build the pipeline over DataFrames instead of a tables folder."""
        d = cls(spark, "", **conventions)
        d.__dict__.update(registry=registry, raw_candidates=candidates, code_mapping=code_mapping,
                          additions=additions, counties=counties)
        if selection is not None:
            d.__dict__["selection"] = selection
        return d

    def with_stored_clean(self) -> "ExamData":
        """Write the clean candidates first, for jobs that read them beside the score
        counts made from them: the records are then aggregated once, not twice."""
        self.__dict__["clean"] = materialize(self.clean)
        return self

    def with_stored_state(self) -> "ExamData":
        """Write the latest records first, for jobs that need more of them than the clean candidates.

        Whatever is derived from now on, the candidate state too, reads the stored records.
        """
        if not self._state_is_stored:
            for derived in ("clean", "counts"):
                self.__dict__.pop(derived, None)
            self.__dict__["latest_records"] = materialize(self.latest_records)
            self.__dict__["candidate_state"] = cand.state_of_latest(self.latest_records)
            self._state_is_stored = True
        return self

    def with_clean(self, clean: DataFrame) -> "ExamData":
        """Read the clean candidates from a table that already holds them."""
        self.__dict__["clean"] = clean
        return self

    def with_stored_registry(self) -> "ExamData":
        """Write the registry's schools first, for jobs that start from them several times."""
        self.__dict__["registry_schools"] = materialize(self.registry_schools)
        return self

    # inputs
    @cached_property
    def raw_candidates(self) -> DataFrame:
        if self._raw_candidates is not None:
            return self._raw_candidates
        return self.tables.candidates

    @cached_property
    def registry(self) -> DataFrame:
        return self.tables.registry

    @cached_property
    def code_mapping(self) -> DataFrame:
        return self.tables.code_mapping

    @cached_property
    def additions(self) -> DataFrame:
        return self.tables.additions

    @cached_property
    def counties(self) -> DataFrame:
        return self.tables.counties

    @cached_property
    def selection(self) -> DataFrame:
        return self.tables.selection

    # candidates
    @cached_property
    def candidate_state(self) -> DataFrame:
        return cand.candidate_state(self.raw_candidates)

    @cached_property
    def latest_records(self) -> DataFrame:
        return cand.latest_records(self.raw_candidates)

    @cached_property
    def clean(self) -> DataFrame:
        return cand.clean_from_latest(self.latest_records)

    @cached_property
    def counts(self) -> DataFrame:
        """Score counts, written once to the checkpoint folder: every report reads
        them, and they are small next to the candidate records behind them."""
        return materialize(sch.score_counts(self.clean))

    @cached_property
    def attendance(self) -> DataFrame:
        return sch.school_attendance(self.counts)

    @cached_property
    def years(self) -> DataFrame:
        """Years with at least one clean candidate (derived from the small counts)."""
        return self.counts.select("year").distinct()

    # schools
    @cached_property
    def registry_schools(self) -> DataFrame:
        return reg.load_registry(self.registry, self.capital_prefix)

    @cached_property
    def corrected_schools(self) -> DataFrame:
        return sch.corrected_schools(self.registry_schools, self.code_mapping, self.additions)

    @cached_property
    def schools(self) -> DataFrame:
        """The corrected school table, materialized: several branches join it."""
        return materialize(sch.ingest_year(self.registry_schools, self.code_mapping,
                                           self.additions, self.attendance))

    # hierarchy
    @cached_property
    def enriched_counts(self) -> DataFrame:
        return enrich_counts(self.counts, self.schools)

    @cached_property
    def expanded(self) -> DataFrame:
        """(year, level, key, cents, cnt) of all six levels; schools have a row for each county, too."""
        return expand_hierarchy(self.enriched_counts)

    @cached_property
    def labels(self) -> DataFrame:
        """Key, level, label and environment of every hierarchy entity."""
        attrs = hierarchy_attributes(self.counts, self.schools, self.years)
        return entity_labels(attrs, self.counties, self.capital_county)
