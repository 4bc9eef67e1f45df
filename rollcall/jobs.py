"""One function per named job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Each job covers the whole tables.  Tables that several branches of a job share,
and those that a job stores, are written while the job is called; the rest of the
plan runs when the caller uses the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import candidates as cand
from rollcall.operators import entities as ent
from rollcall.operators import merge
from rollcall.operators import registry as reg
from rollcall.operators import schools as sch
from rollcall.plans import analysis as ana
from rollcall.plans import dashboard as dash
from rollcall.plans import hierarchy as hier
from rollcall.plans import fairness, history, outcomes, pages, publication, registry_review, standing
from rollcall.plans import regional as regi
from rollcall.plans import reports as rep
from rollcall.plans.edition import Edition
from rollcall.plans.exam import ExamData
from rollcall.session import materialize, new_work_dir
from rollcall.sources import reports, store
from rollcall.streaming.arrivals import FileArrivals
from rollcall.streaming.report import StreamingHierarchyReport
from rollcall.streaming.source import stream_source


def _data(spark: SparkSession, root: str) -> ExamData:
    return ExamData(spark, root)


def _report(d: ExamData) -> DataFrame:
    return hier.hierarchy_report(d.expanded, d.years, d.labels)


# Flagship -------------------------------------------------------------------

def _edition(spark: SparkSession, root: str) -> Edition:
    return Edition(_data(spark, root), new_work_dir(spark, "edition"))


def hierarchy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year, every entity with attendance, mean, top shares and bins.

    The report is written by year (Parquet and JSON lines) and read back.
    """
    return _edition(spark, root).hierarchy_report()


# Registry -------------------------------------------------------------------

def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry lines after the preamble with a numeric code, typed."""
    return reg.read_registry(_data(spark, root).registry)


def normalize_localities(spark: SparkSession, root: str) -> DataFrame:
    """Capital sector lines with the capital's name stripped from locality and village."""
    lines = reg.read_registry(_data(spark, root).registry)
    return reg.normalize_localities(lines).select("year", "line_no", "locality", "village")


def classify_schools(spark: SparkSession, root: str) -> DataFrame:
    """High school or other school for every registry line, from its name."""
    lines = reg.read_registry(_data(spark, root).registry)
    return reg.classify_schools(lines).select("year", "line_no", "school_type")


def load_registry(spark: SparkSession, root: str) -> DataFrame:
    """One typed school per (year, school_id), written with its quarantine."""
    return _edition(spark, root).load_registry()


def quarantine_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry lines the school load rejects, with the reason."""
    return reg.quarantine_registry(_data(spark, root).registry)


def check_school_keys(spark: SparkSession, root: str) -> DataFrame:
    """School codes listed on more than one line of a year."""
    return reg.check_school_keys(_data(spark, root).registry)


# Candidates -----------------------------------------------------------------

def read_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every published record, typed, repeats and corrections kept."""
    return cand.read_candidates(_data(spark, root).raw_candidates)


def resolve_appeals(spark: SparkSession, root: str) -> DataFrame:
    """Effective subject marks of every record."""
    return cand.resolve_appeals(_data(spark, root).raw_candidates)


def audit_appeals(spark: SparkSession, root: str) -> DataFrame:
    """Records whose appeal and final marks disagree."""
    return cand.audit_appeals(_data(spark, root).raw_candidates)


def load_candidates(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per candidate and year, written with quarantine and appeal audit."""
    return _edition(spark, root).load_candidates()


def present_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Clean candidates with a positive score."""
    return cand.present_candidates(_data(spark, root).clean)


def quarantine_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Records the candidate load leaves out, with the reason."""
    return cand.quarantine_candidates(_data(spark, root).raw_candidates)


def check_candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Candidate codes with several records in a year: repeats, corrections, conflicts."""
    return cand.check_candidate_keys(_data(spark, root).raw_candidates)


def candidate_lineage(spark: SparkSession, root: str) -> DataFrame:
    """File and time of each clean candidate's kept record, and its record counts."""
    return cand.candidate_lineage(_data(spark, root).raw_candidates)


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """How later corrected records changed scores, per county."""
    return cand.correction_audit(_data(spark, root).raw_candidates)


# Schools --------------------------------------------------------------------

def school_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Present and absent candidates per school code named by candidates."""
    return _data(spark, root).attendance


def remap_school_codes(spark: SparkSession, root: str) -> DataFrame:
    """Registry codes and the codes candidates use after the correction list."""
    d = _data(spark, root)
    return sch.remap_school_codes(d.registry_schools, d.code_mapping).select(
        "year", "registry_id", "school_id")


def append_schools(spark: SparkSession, root: str) -> DataFrame:
    """Corrected registry schools plus the hand-entered additions."""
    return _data(spark, root).corrected_schools


def attach_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Present and absent counts on every corrected school, orphans included."""
    d = _data(spark, root)
    return sch.attach_attendance(d.corrected_schools, d.attendance).select(
        "year", "school_id", "present", "absent")


def find_orphan_schools(spark: SparkSession, root: str) -> DataFrame:
    """Corrected schools that no candidate of the year names."""
    d = _data(spark, root)
    return sch.find_orphan_schools(d.corrected_schools, d.attendance).select(
        "year", "school_id", "county", "name")


def prune_orphan_schools(spark: SparkSession, root: str) -> DataFrame:
    """Corrected schools that some candidate of the year names."""
    d = _data(spark, root)
    return sch.prune_orphan_schools(d.corrected_schools, d.attendance).select(
        *sch.SCHOOL_COLUMNS)


def ingest_year(spark: SparkSession, root: str) -> DataFrame:
    """The edition's school table with attendance, written with every side output."""
    return _edition(spark, root).ingest_year()


def tag_environment(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate urban or rural by its school; unknown schools count as urban."""
    d = _data(spark, root).with_stored_clean()
    return ent.tag_environment(d.clean, d.schools).select("year", "candidate_id", "environment")


def enrich_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of known schools with the school's attributes."""
    d = _data(spark, root).with_stored_clean()
    return ent.enrich_candidates(d.clean, d.schools)


# Hierarchy ------------------------------------------------------------------

def label_entities(spark: SparkSession, root: str) -> DataFrame:
    """Key, level, label and environment of every report entity."""
    return _data(spark, root).labels


def hierarchy_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Present and absent counts of every entity."""
    d = _data(spark, root)
    return rep.hierarchy_attendance(d.expanded, d.years)


def hierarchy_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of present candidates of every entity."""
    return rep.hierarchy_means(_data(spark, root).expanded)


def score_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Present candidates per entity and exact score."""
    return rep.score_frequencies(_data(spark, root).expanded)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Long-form half-point histogram per entity."""
    return rep.score_histogram(_data(spark, root).expanded)


def pivot_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The 19 zero-filled bin columns per entity."""
    d = _data(spark, root)
    return rep.pivot_histogram(d.expanded, d.years)


def top_share(spark: SparkSession, root: str) -> DataFrame:
    """Cutoff and mean of the best 10, 25 and 50 percent per entity."""
    return rep.top_share(_data(spark, root).expanded)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of report entities per year."""
    return rep.entity_counts(_data(spark, root).labels)


# Dashboard ------------------------------------------------------------------

def attendance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Attendance percentage of every entity."""
    return dash.attendance_rate(
        hierarchy_attendance(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Each bin's share of present candidates, 19 rows per entity."""
    return dash.score_distribution(_report(_data(spark, root)))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for the selected entities."""
    d = _data(spark, root)
    return dash.dashboard_summary(_report(d), d.selection)


def compare_entities(spark: SparkSession, root: str) -> DataFrame:
    """Selected entities and metrics in long form."""
    d = _data(spark, root)
    return dash.compare_entities(_report(d), d.selection)


# Regional report ------------------------------------------------------------

def _regional(d: ExamData) -> DataFrame:
    return regi.regional_report(d.counts, d.schools, d.years, d.counties, d.capital_county)


def regional_report(spark: SparkSession, root: str) -> DataFrame:
    """Country and county report over all present candidates, unknown schools included.

    The report is written by year and read back.
    """
    return _edition(spark, root).regional_report()


def regional_means(spark: SparkSession, root: str) -> DataFrame:
    """Present count and mean per country, county and their environment halves."""
    d = _data(spark, root)
    return regi.regional_means(d.counts, d.schools)


def regional_absences(spark: SparkSession, root: str) -> DataFrame:
    """Absences from the school table by the school's own county and environment."""
    return regi.regional_absences(_data(spark, root).schools).select(
        "year", "level", "key", "absent")


def regional_top_share(spark: SparkSession, root: str) -> DataFrame:
    """Top shares of the regional entities, with no one-row minimum."""
    return regi.regional_top_share(_regional(_data(spark, root)))


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    """Where the regional and hierarchy reports disagree."""
    d = _data(spark, root)
    return regi.reconcile_reports(_regional(d), _report(d))


# Analyses -------------------------------------------------------------------

def county_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked by mean score and by attendance."""
    return ana.county_ranking(_report(_data(spark, root)))


def environment_gap(spark: SparkSession, root: str) -> DataFrame:
    """Urban minus rural mean per county and for the country."""
    return ana.environment_gap(_report(_data(spark, root)))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Attendance and mean of each entity in both editions."""
    return ana.year_over_year(_report(_data(spark, root)))


def school_league_table(spark: SparkSession, root: str) -> DataFrame:
    """Schools ranked within their county by mean score."""
    d = _data(spark, root)
    return ana.school_league_table(_report(d), d.schools)


def check_report_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the report's laws; empty when consistent."""
    return ana.check_report_invariants(materialize(_report(_data(spark, root))))


def subject_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Half-point histogram of each subject's marks per county."""
    return ana.subject_histogram(_data(spark, root).clean)


def subject_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean mark per subject for every entity."""
    d = _data(spark, root).with_stored_clean()
    return ana.subject_means(d.clean, d.schools, d.expanded)


def subject_top_share(spark: SparkSession, root: str) -> DataFrame:
    """Top shares of each subject's marks for every entity."""
    d = _data(spark, root).with_stored_clean()
    return ana.subject_top_share(d.clean, d.schools)


def appeal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Appeals that changed marks, per county and subject."""
    return ana.appeal_summary(_data(spark, root).clean)


def cross_county_schools(spark: SparkSession, root: str) -> DataFrame:
    """Schools with candidates from several county files."""
    d = _data(spark, root)
    return ana.cross_county_schools(d.enriched_counts, d.schools)


def locality_environment_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Localities listing both urban and rural schools."""
    return ana.locality_environment_conflicts(_data(spark, root).schools)


def unknown_school_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of missing or unknown school codes, per county."""
    d = _data(spark, root)
    return ana.unknown_school_candidates(d.counts, d.schools)


def school_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per county and school type, high schools against the rest."""
    d = _data(spark, root)
    return ana.school_type_report(d.counts, d.schools)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Score quantiles of every entity."""
    return ana.approx_score_quantiles(_data(spark, root).expanded)


def approx_top_share(spark: SparkSession, root: str) -> DataFrame:
    """Top shares of every entity, from the bounded frequency table."""
    return rep.top_share(_data(spark, root).expanded)


def approx_distinct_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Records and estimated distinct candidate codes per county file and year."""
    return ana.approx_distinct_candidates(_data(spark, root).raw_candidates)


# Files ----------------------------------------------------------------------

def replace_year(spark: SparkSession, root: str) -> DataFrame:
    """Store clean candidates by year, then replace 2024 with a reload of county S only.

    The result is the stored table read back: 2023 as first written, 2024 as
    replaced.  The table lives in a new folder under the checkpoint folder.
    """
    d = _data(spark, root)
    path = new_work_dir(spark, "clean-candidates") + "/table"
    store.replace_years(d.clean, path)
    part = d.raw_candidates.where((F.col("year") == 2024) & (F.col("county") == "S"))
    store.replace_years(cand.load_candidates(part), path, years=[2024])
    return store.read_partitioned(spark, path, list(cand.CLEAN_COLUMNS))


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the hierarchy report as JSON lines by year and read it back."""
    path = new_work_dir(spark, "report-json")
    reports.export_report(_report(_data(spark, root)), path)
    return reports.read_report(spark, path)


def read_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Export the report, then load one year of it back for the dashboard."""
    path = new_work_dir(spark, "report-json")
    reports.export_report(_report(_data(spark, root)), path)
    return reports.read_report(spark, path, year)


def export_selection(spark: SparkSession, root: str) -> DataFrame:
    """Write the selected entities of each year as one JSON object per year; read back."""
    d = _data(spark, root)
    path = new_work_dir(spark, "selection-json")
    reports.export_selection(dash.export_selection_json(_report(d), d.selection), path)
    return reports.read_selection(spark, path)


# Incremental loads ----------------------------------------------------------

def upsert_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Store records published before the median time, merge the later ones."""
    d = _data(spark, root)
    cutoff = merge.median_publication_micros(d.raw_candidates)
    return merge.upsert_candidates(spark, d.raw_candidates, cutoff,
                                   new_work_dir(spark, "candidate-upsert"))


def incremental_county_load(spark: SparkSession, root: str) -> DataFrame:
    """Load candidate files one county file at a time, committing each."""
    load = merge.FileByFileLoad(spark, _data(spark, root).raw_candidates,
                                new_work_dir(spark, "county-load"))
    load.run()
    return load.clean()


# Streams --------------------------------------------------------------------

def stream_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of county files by publication day, from the candidates as a stream."""
    folder, files = stream_source(spark, root, "candidates")
    job = FileArrivals(spark, folder, new_work_dir(spark, "arrivals"), file_glob=files)
    job.run()
    return job.result()


def stream_hierarchy_report(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy report kept current over the candidates read as a stream."""
    folder, files = stream_source(spark, root, "candidates")
    job = StreamingHierarchyReport(spark, folder, root, new_work_dir(spark, "stream-report"),
                                   file_glob=files)
    job.run()
    return job.report()


# Added analyses -------------------------------------------------------------

def school_trend(spark: SparkSession, root: str) -> DataFrame:
    """Schools in both editions, matched across renamed codes, with their change in mean."""
    d = _data(spark, root)
    return ana.school_trend(_report(d), d.code_mapping)


def subject_gap(spark: SparkSession, root: str) -> DataFrame:
    """Urban minus rural mean mark per subject for every county and the country."""
    d = _data(spark, root).with_stored_clean()
    return ana.subject_gap(ana.subject_means(d.clean, d.schools, d.expanded))


def appeal_outcomes_by_school(spark: SparkSession, root: str) -> DataFrame:
    """Appeals filed and marks changed per school and subject, against the pooled rate."""
    d = _data(spark, root).with_stored_state()
    return outcomes.appeal_outcomes_by_school(d.candidate_state, d.schools)


def locality_league_table(spark: SparkSession, root: str) -> DataFrame:
    """Localities ranked within their county by mean score."""
    return outcomes.locality_league_table(_report(_data(spark, root)))


def check_scores(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose score isn't the mean of their marks."""
    return outcomes.check_scores(_data(spark, root).clean)


def candidate_standing(spark: SparkSession, root: str) -> DataFrame:
    """Every present candidate's place in the country, county, locality and school."""
    d = _data(spark, root).with_stored_clean()
    return standing.candidate_standing(d.clean, d.counts, d.schools)


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    """Country and county figures at the end of every day with published records."""
    return history.publication_history(_data(spark, root).raw_candidates)


def publish_edition(spark: SparkSession, root: str) -> DataFrame:
    """Write every table of all years, and publish the years whose report passes its checks."""
    edition = _edition(spark, root)
    return publication.publish_edition(edition, publication.Publications(spark, edition.path("published")))


def publish_safe_report(spark: SparkSession, root: str) -> DataFrame:
    """Results from country to school, without figures that give away a pupil's score."""
    return _edition(spark, root).safe_report()


def export_place_pages(spark: SparkSession, root: str) -> DataFrame:
    """One page of data for each place, as JSON by year; returns how the pages are linked."""
    edition = _edition(spark, root)
    return pages.read_links(spark, edition.place_pages())


def equate_editions(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every entity, also on the scale of the latest edition."""
    edition = _edition(spark, root)
    return fairness.equated_means(edition.data.expanded, edition.score_conversion())


def school_value_added(spark: SparkSession, root: str) -> DataFrame:
    """Schools beside what is expected of schools in like circumstances."""
    d = _data(spark, root)
    return fairness.school_value_added(d.counts, d.schools)


def school_rank_ranges(spark: SparkSession, root: str) -> DataFrame:
    """How far each school's rank in its county can be trusted."""
    d = _data(spark, root)
    league = ana.school_league_table(_report(d), d.schools)
    return fairness.school_rank_ranges(league, d.counts, d.schools)


# Registry upkeep ------------------------------------------------------------

def suggest_code_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stale registry codes beside the codes that candidates use instead."""
    d = _data(spark, root)
    return registry_review.suggest_code_corrections(
        d.registry_schools, registry_review.named_codes(d.counts), d.code_mapping, d.additions)


def suggest_additions(spark: SparkSession, root: str) -> DataFrame:
    """Schools that candidates name and the registry lacks, as another year has them."""
    d = _data(spark, root)
    return registry_review.suggest_additions(
        sch.remap_school_codes(d.registry_schools, d.code_mapping), d.corrected_schools,
        registry_review.named_codes(d.counts), d.additions)


def registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Schools opened, closed, recoded, renamed, moved or reclassified since the edition before."""
    d = _data(spark, root)
    return registry_review.registry_changes(d.corrected_schools, d.code_mapping)
