"""Round trips through files, merges and restarts equal the one-shot results."""

import os

import pyarrow.parquet as pq
from conftest import tables_dir
from sqlcheck import compare

from rollcall import jobs
from rollcall.plans import hierarchy
from rollcall.sources import reports
from rollcall.sources.tables import read_table
from rollcall.streaming.arrivals import FILE_ARRIVALS_SQL, FileArrivals
from rollcall.streaming.report import StreamingHierarchyReport

ODD = "odd"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_json_round_trip(spark, scratch):
    root = tables_dir("sf0.001")
    report = jobs.hierarchy_report(spark, root)
    path = os.path.join(scratch, "report")
    reports.export_report(report, path)
    back = reports.read_report(spark, path)
    assert _rows(back) == _rows(report)
    assert back.schema == reports.read_report(spark, path, 2024).schema
    assert reports.read_report(spark, path, 1999).count() == 0
    text = open([os.path.join(dp, f) for dp, _, fs in os.walk(path)
                 for f in fs if f.endswith(".json")][0], encoding="utf-8").read()
    assert "ROMÂNIA" in text  # letters are kept, not escaped


def test_export_selection_parses_to_report_rows(spark):
    import json
    root = tables_dir("sf0.001")
    report = {(r["year"], r["key"]): r.asDict() for r in jobs.hierarchy_report(spark, root)
              .where("level <= 2").collect()}
    sel = [r["key"] for r in read_table(spark, root, "selection").collect()]
    for row in jobs.export_selection(spark, root).collect():
        obj = json.loads(row["json"])
        for key, fields in obj.items():
            assert key in sel
            want = dict(report[(row["year"], key)])
            want.pop("year")
            assert fields == want


def _split_by_time(root, folder, parts, order="ascending"):
    """Write the candidates as several Parquet files in publication order
    (or its reverse, so that earlier records arrive late)."""
    table = pq.read_table(os.path.join(root, "candidates.parquet"))
    table = table.sort_by([("published_at", order)])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_streams_equal_batch_results_across_restarts(spark, scratch):
    root = tables_dir("sf0.001")
    arriving = os.path.join(scratch, "arriving")
    staged = os.path.join(scratch, "staged")
    files = _split_by_time(root, staged, 4)
    os.makedirs(arriving)
    work_a, work_r = os.path.join(scratch, "a"), os.path.join(scratch, "r")
    for upto in (2, 4):  # a stop after two files, then a restart with the rest
        for f in files[:upto]:
            target = os.path.join(arriving, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)
        FileArrivals(spark, arriving, work_a, max_files_per_trigger=1).run()
        StreamingHierarchyReport(spark, arriving, root, work_r, max_files_per_trigger=1).run()
    arrivals = FileArrivals(spark, arriving, work_a).result()
    _, diffs = compare(arrivals, FILE_ARRIVALS_SQL, root)
    assert not diffs, diffs
    job = StreamingHierarchyReport(spark, arriving, root, work_r)
    _, diffs = compare(job.report(), hierarchy.HIERARCHY_REPORT_SQL, root)
    assert not diffs, diffs
    stored = spark.read.parquet(os.path.join(work_r, "report"))
    assert stored.count() == job.report().count()


def test_edition_writes_side_outputs_and_reruns_the_same(spark, scratch):
    from rollcall.plans.edition import Edition
    from rollcall.plans.exam import ExamData

    root = tables_dir(ODD)
    ed = Edition(ExamData(spark, root), scratch)
    schools = _rows(ed.ingest_year())
    report = _rows(ed.hierarchy_report())
    for name in ("registry_quarantine", "school_key_check", "candidate_quarantine",
                 "appeal_audit", "orphan_schools", "candidates", "registry_schools"):
        assert spark.read.parquet(os.path.join(scratch, name)).count() > 0, name
    assert reports.read_report(spark, os.path.join(scratch, "hierarchy_report_json")).count() \
        == len(report)
    again = Edition(ExamData(spark, root), scratch)
    assert _rows(again.ingest_year()) == schools
    assert _rows(again.hierarchy_report()) == report


def test_stream_report_with_records_arriving_out_of_order(spark, scratch):
    root = tables_dir(ODD)
    arriving = os.path.join(scratch, "arriving")
    _split_by_time(root, arriving, 3, order="descending")
    job = StreamingHierarchyReport(spark, arriving, root, os.path.join(scratch, "r"),
                                   max_files_per_trigger=1, refresh_each_batch=False)
    job.run()
    _, diffs = compare(job.report(), hierarchy.HIERARCHY_REPORT_SQL, root)
    assert not diffs, diffs
