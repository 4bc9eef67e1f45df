"""Plan shape: no Python in the hot path, no single-partition steps, pushdown."""

import os
from datetime import datetime

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators import candidates as cand
from rollcall.plans import analysis as ana
from rollcall.plans import history, outcomes, standing
from rollcall.plans.edition import Edition
from rollcall.plans.exam import ExamData
from rollcall.session import materialize
from rollcall.sources.tables import read_table
from rollcall.streaming.candidate_state import score_count_deltas
from rollcall.streaming.runs import BatchRuns

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(spark):
    return ExamData(spark, tables_dir("sf0.001"))


def test_stream_and_key_check_keep_to_spark_operators(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "candidates")
    states = cand.candidate_state(raw)
    text = plan_text(score_count_deltas(states, states.where(F.col("year") == 2024)))
    assert not any(node in text for node in PYTHON_NODES) and "Pandas" not in text
    assert "Expand" not in plan_text(cand.check_candidate_keys(raw))  # no copies of each record


def test_jobs_with_clean_candidates_aggregate_the_records_once(spark):
    for job in (jobs.tag_environment, jobs.subject_top_share):
        assert "candidates.parquet" not in plan_text(job(spark, tables_dir("sf0.001")))


def test_scans_read_only_needed_columns_and_push_filters(spark):
    plan = plan_text(jobs.read_registry(spark, tables_dir("sf0.001")))
    scan = [x for x in plan.splitlines() if "FileScan parquet" in x][0]
    assert "address" not in scan.split("ReadSchema")[1]
    assert "line_no" in scan.split("PushedFilters")[1].split("]")[0]


def test_registry_load_reads_no_candidates_and_an_edition_stores_their_state(spark, scratch):
    data = ExamData(spark, tables_dir("sf0.001"))
    edition = Edition(data, scratch)
    edition.load_registry()
    assert not {"candidate_state", "clean", "counts"} & set(data.__dict__)
    edition.ingest_year()
    assert "candidates.parquet" not in plan_text(data.candidate_state) + plan_text(data.clean)
    assert "registry.parquet" not in plan_text(data.registry_schools) + plan_text(data.corrected_schools)


def test_reports_of_an_edition_read_its_written_candidates_of_the_years_run(spark, scratch):
    Edition(ExamData(spark, tables_dir("sf0.001")), scratch).load_candidates()
    records = read_table(spark, tables_dir("sf0.001"), "candidates").where("year = 2024")
    data = ExamData(spark, tables_dir("sf0.001"), raw_candidates=records)
    Edition(data, scratch).load_candidates()
    assert {f.split("/year=")[0] for f in data.clean.inputFiles()} == {f"file://{scratch}/candidates"}
    assert [r.year for r in data.years.collect()] == [2024]


def test_latest_records_hold_the_fields_of_clean_candidates_once(spark):
    def record(name, day, score, code="1", mark=None):
        return (2024, datetime(2024, 7, day), name, "a.json", "A", code, score, mark, *[None] * 8)

    raw = spark.createDataFrame(
        [record("once", 1, 8.2), record("copied", 1, None), record("copied", 1, None), record("corrected", 1, 5.0),
         record("corrected", 2, 6.0, None, 8.201), record("disputed", 1, 5.0), record("disputed", 1, 6.0)],
        "year int, published_at timestamp, name string, source_file string, county string, schoolCode string, "
        + ", ".join(f"{c} double" for c in cand.PACKED_FIELDS))
    latest = cand.latest_records(raw)
    assert [r["name"] for r in latest.where("lo IS NOT NULL").collect()] == ["disputed"]
    state = cand.candidate_state(raw)
    assert sorted(map(repr, cand.state_of_latest(latest).collect())) == sorted(map(repr, state.collect()))
    assert sorted(map(repr, cand.clean_from_latest(latest).collect())) == sorted(
        map(repr, cand.clean_from_state(state).collect()))


def test_candidate_records_are_shuffled_once_before_they_are_aggregated(spark):
    plan = plan_text(cand.candidate_state(read_table(spark, tables_dir("sf0.001"), "candidates")))
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")  # the plan's last steps come first


def test_candidate_records_are_shuffled_with_packed_marks(spark):
    plan = plan_text(cand.check_candidate_keys(read_table(spark, tables_dir("sf0.001"), "candidates")))
    compared = [line for line in plan.splitlines() if "keys=[year" in line and "published_at" in line]
    assert compared and all("marks" in line and "lmf" not in line for line in compared)
    assert "REPARTITION_BY_NUM" in plan  # else few tasks get more records than they can sort in memory


def test_packed_marks_keep_every_value(spark):
    marks = [None, 0.0, 0.01, 8.2, 9.99, 10.0, 40.94, 40.95, 8.201, -1.0, 1e30, float("inf")]
    kinds = "year int, published_at timestamp, name string, source_file string, county string, schoolCode string, "
    rows = [(2024, datetime(2024, 7, 1), f"{i}-{j}", "a.json", "A", "1", a, b, *[None] * 7, a)
            for i, a in enumerate(marks) for j, b in enumerate(marks)]
    raw = spark.createDataFrame(rows, kinds + ", ".join(f"{c} double" for c in cand.PACKED_FIELDS))
    state = cand.candidate_state(raw).select("name", *[f"hi.{c}" for c in cand.PACKED_FIELDS])
    assert {tuple(r) for r in state.collect()} == {(r[2], *r[6:]) for r in rows}


def test_report_is_computed_once_for_all_its_checks(spark):
    assert "Window" not in plan_text(jobs.check_report_invariants(spark, tables_dir("sf0.001")))


def test_subject_marks_are_added_up_once(data):
    assert "candidates.parquet" not in plan_text(ana.subject_means(data.clean, data.schools, data.expanded))


def test_subject_means_add_up_marks_before_the_shuffle(spark, data):
    plan = plan_text(ana.subject_means(data.clean, data.schools, data.expanded))
    counted = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "subject" in line]
    assert counted and not any("cents" in line for line in counted)


def test_first_batch_of_a_stream_is_merged_with_nothing(spark, scratch):
    arrived = materialize(cand.candidate_state(read_table(spark, tables_dir("sf0.001"), "candidates")))
    earlier = BatchRuns(spark, scratch, arrived.schema, cand.merge_states).before(0)
    plan = plan_text(score_count_deltas(earlier, arrived))
    assert plan.count("Exchange") == 1 and "Join" not in plan  # the score counts alone are shuffled


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they are for tables too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_standing_joins_the_candidates_to_one_large_table(data, no_broadcast):
    plan = plan_text(standing.candidate_standing(data.clean, data.counts, data.schools))
    assert plan.count("SortMergeJoin") == 4  # three of them join one row for each school


def test_history_shuffles_the_records_once(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "candidates")
    assert plan_text(history.daily_changes(history.daily_states(raw))).count("Exchange") == 2  # records, then sums


def test_records_of_a_file_are_folded_by_the_merge_alone(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "candidates")
    assert "Exchange" not in plan_text(cand.record_states(raw))
    merged, state = cand.merge_states(cand.record_states(raw)), cand.candidate_state(raw)
    assert merged.count() == state.count() and merged.exceptAll(state).isEmpty()


def test_only_candidates_with_an_appeal_are_cleaned_for_its_outcome(data):
    plan = plan_text(outcomes.appeal_outcomes_by_school(data.candidate_state, data.schools))
    assert "isnotnull(coalesce(hi" in plan
