"""Loads and reports on small made-up rows: late files, similar names, empty reruns, shared codes."""

import datetime
import os

import pyarrow.parquet as pq
from conftest import tables_dir
from rollcall import jobs
from rollcall.operators import schools
from rollcall.plans import regional
from rollcall.streaming.source import CANDIDATE_SCHEMA


def records(spark, rows, score=7.0, day=1):
    """Candidate records of (name, file), all made up."""
    when = datetime.datetime(2024, 7, day)
    marks = [7.0, None, 7.0, 7.0, None, 7.0, None, None, None]
    return spark.createDataFrame(
        [(2024, file, when, name, "AB", "0123456789", score, *marks) for name, file in rows], CANDIDATE_SCHEMA)


def test_corrected_code_that_is_listed_gives_one_school(spark):
    listed = [(2024, code, "AB", "X", "X", "URBAN", "liceu", name) for code, name in ((902, "old"), (202, "new"))]
    table = spark.createDataFrame(listed, "year int, school_id long, county string, locality string, village string, "
                                          "environment string, school_type string, name string")
    mapping = spark.createDataFrame([(2024, 902, 202)], "year int, old_id long, new_id long")
    remapped = schools.remap_school_codes(table, mapping)
    kept = schools.append_schools(remapped, table.limit(0)).collect()
    assert [(r.school_id, r.name) for r in kept] == [(202, "new")]
    assert [r.registry_id for r in schools.find_displaced_schools(remapped).collect()] == [902]


def test_null_and_empty_environments_share_an_entity(spark):
    table = spark.createDataFrame([(2024, "AB", None, 1), (2024, "AB", "", 2), (2024, None, "", 4)],
                                  "year int, county string, environment string, absent long")
    got = [tuple(r) for r in regional.regional_absences(table).collect()]
    assert len({r[:3] for r in got}) == len(got)
    assert {r[2]: r[3] for r in got if r[2] == "AB:"} == {"AB:": 3}


def test_streams_read_tables_of_several_files(spark, scratch):
    root = os.path.join(scratch, "tables")
    whole = pq.read_table(os.path.join(tables_dir("sf0.001"), "candidates.parquet"))
    os.makedirs(os.path.join(root, "candidates.parquet"))
    for i in range(3):
        pq.write_table(whole.take(list(range(i, whole.num_rows, 3))),
                       os.path.join(root, "candidates.parquet", f"part-{i}.parquet"))
    got, expected = (sorted(map(str, jobs.stream_file_arrivals(spark, r).collect()))
                     for r in (root, tables_dir("sf0.001")))
    assert got == expected
