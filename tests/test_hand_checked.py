"""Appeals, conflicts and broken reports on a few rows made up for the tests, with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

from rollcall import conventions as C
from rollcall.operators import candidates as cand
from rollcall.plans import analysis
from rollcall.streaming.source import CANDIDATE_SCHEMA

TIME = datetime(2024, 7, 1)


def _record(name, **fields):
    row = dict.fromkeys(CANDIDATE_SCHEMA.names) | {
        "year": 2024, "source_file": "ab.json", "published_at": TIME, "name": name,
        "county": "AB", "schoolCode": "101", "mev": 6.0} | fields
    return tuple(row[c] for c in CANDIDATE_SCHEMA.names)


def test_appeals_and_conflicts(spark):
    raw = spark.createDataFrame([
        _record("raised", ri=7.0, ra=8.0, rf=8.0, mi=5.0),
        _record("lowered", ri=7.0, mi=5.0, ma=4.0, mf=4.0),
        _record("unequal", ri=7.0, ra=9.0, rf=8.0, mi=5.0),
        _record("conflict", mev=6.0), _record("conflict", mev=6.5),
        _record(None),
    ], CANDIDATE_SCHEMA)
    clean = {r.candidate_id: (r.romanian, r.initial_romanian, r.maths, r.initial_maths)
             for r in cand.load_candidates(raw).collect()}
    seven, five, eight, four = map(Decimal, ("7.00", "5.00", "8.00", "4.00"))
    assert clean == {"raised": (eight, seven, five, None), "lowered": (seven, None, four, five),
                     "unequal": (eight, seven, five, None)}
    assert [r.candidate_id for r in cand.audit_appeals(raw).collect()] == ["unequal"]
    left_out = sorted((r.reason, r.mev) for r in cand.quarantine_candidates(raw).collect())
    assert left_out == [("conflict", 6.0), ("conflict", 6.5), ("no_name", 6.0)]
    keys = cand.check_candidate_keys(raw.union(raw.where("mev = 6.5"))).collect()
    assert [(r.candidate_id, r.records, r.versions, r.distinct_rows, r.conflict) for r in keys] \
        == [("conflict", 3, 1, 2, True)]


def _report_year(year):
    """A consistent report: one urban school with two present candidates and one absent."""
    country = C.COUNTRY_KEY
    keys = [(0, country), (0, f"{country}:{C.URBAN}"), (1, "AB"), (1, f"AB:{C.URBAN}"), (2, "AB/X"), (3, "101")]
    stats = dict.fromkeys(("mean", "n10", "m10", "n25", "m25", "n50", "m50"), 6.0)
    bins = dict.fromkeys(analysis.BIN_COLUMNS, 0) | {analysis.BIN_COLUMNS[0]: 2}
    return [{"year": year, "level": level, "key": key, "present": 2, "absent": 1} | stats | bins
            for level, key in keys]


def test_each_broken_rule_is_found(spark):
    sound, bins, order, empty, rollup = (_report_year(y) for y in range(2020, 2025))
    bins[-1][analysis.BIN_COLUMNS[1]] = 1
    order[-1]["m10"] = 5.0
    nobody = dict.fromkeys(analysis.BIN_COLUMNS, 0) | {"key": "102", "present": 0, "absent": 0}
    empty.append(empty[-1] | nobody)
    rollup[-1]["absent"] = 0
    report = spark.createDataFrame(sound + bins + order + empty + rollup)
    found = {(r.year, r.key, r.rule) for r in analysis.check_report_invariants(report).collect()}
    assert found == {(2021, "101", "bins"), (2022, "101", "order"), (2023, "102", "empty"),
                     (2024, C.COUNTRY_KEY, "rollup")}
