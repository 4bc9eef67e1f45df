"""A case small enough to check by hand: ties, exact halves, absences, remapped,
orphan and unknown schools.  Names, codes and scores are made up for the test.
It uses the original capital spelling ('B', 'BUCUREŞTI') to exercise the
convention parameters."""

import datetime as dt

import pytest

from rollcall.plans import hierarchy as hier
from rollcall.plans import regional as regi
from rollcall.plans.exam import ExamData
from rollcall.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 7, 1, 9, 0, 0)


def _schema(name):
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def _registry(spark):
    rows = [
        (2024, 1, "EXPORT", None, None, None, None, None, None),
        (2024, 2, "", "", "", "", "", "", ""),
        (2024, 3, "Note", None, None, None, None, None, None),
        (2024, 4, "JUDET", "LOCALITATE", "SAT", "MEDIU", "COD", "DENUMIRE", "ADRESA"),
        (2024, 5, "B", "BUCUREŞTI SECTORUL 1", "BUCUREŞTI SECTORUL 1", "URBAN", "0101", "Colegiul A", "x"),
        (2024, 6, "AB", "AIUD", "AIUD", "URBAN", "201", "LICEUL B", "x"),
        (2024, 7, "AB", "ALBAC", "ALBAC", "RURAL", " 902 ", "Scoala C", "x"),
        (2024, 8, "AB", "ALBAC", "ALBAC", "RURAL", "203", "Scoala D", "x"),
        (2024, 9, "AB", "ALBAC", "ALBAC", "RURAL", "204", "Scoala E", "x"),
        (2024, 10, "AB", "ALBAC", "ALBAC", "RURAL", "#VALUE!", "Bad", "x"),
        (2024, 11, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, _schema("registry"))


def _candidates(spark):
    scores = [("101", "B", [10.0, 9.5, 9.5, 9.49, 7.0, -2.0]),
              ("201", "AB", [8.01, 8.0, 0.0]),
              ("202", "AB", [5.0, 4.99, 1.0]),
              ("203", "AB", [-2.0]),
              ("999", "AB", [6.0])]
    rows, i = [], 0
    for code, county, marks in scores:
        for m in marks:
            i += 1
            rows.append((2024, f"{county.lower()}-candidate.json", T0, f"C{i}", county, code, m)
                        + (None,) * 9)
    # an exact repeat and an earlier, corrected record of C1
    rows.append(rows[0])
    rows.append((2024, "b-candidate.json", T0 - dt.timedelta(days=3), "C1", "B", "101", 3.0)
                + (None,) * 9)
    return spark.createDataFrame(rows, _schema("candidates"))


@pytest.fixture(scope="module")
def data(spark):
    return ExamData.from_frames(
        spark,
        registry=_registry(spark),
        candidates=_candidates(spark),
        code_mapping=spark.createDataFrame([(2024, 902, 202)], _schema("code_mapping")),
        additions=spark.createDataFrame([], _schema("additions")),
        counties=spark.createDataFrame([("B", "BUCUREȘTI"), ("AB", "ALBA")], _schema("counties")),
        capital_prefix="BUCUREŞTI", capital_county="B")


# (present, absent, mean, n10, m10, n25, m25, n50, m50) per key
EXPECTED = {
    "RO": (10, 3, 7.25, 10.00, 10.00, 9.50, 9.67, 8.01, 9.30),
    "RO:URBAN": (7, 2, 8.79, 10.00, 10.00, 9.50, 9.75, 9.49, 9.62),
    "RO:RURAL": (3, 1, 3.66, 5.00, 5.00, 5.00, 5.00, 4.99, 5.00),
    "AB:RURAL": (3, 1, 3.66, 5.00, 5.00, 5.00, 5.00, 4.99, 5.00),
    "AB:ALBAC": (3, 1, 3.66, 5.00, 5.00, 5.00, 5.00, 4.99, 5.00),
    "B": (5, 1, 9.10, 10.00, 10.00, 10.00, 10.00, 9.50, 9.67),
    "B:URBAN": (5, 1, 9.10, 10.00, 10.00, 10.00, 10.00, 9.50, 9.67),
    "B:SECTORUL 1": (5, 1, 9.10, 10.00, 10.00, 10.00, 10.00, 9.50, 9.67),
    "101": (5, 1, 9.10, 10.00, 10.00, 10.00, 10.00, 9.50, 9.67),
    "AB": (5, 2, 5.40, 8.01, 8.01, 8.01, 8.01, 5.00, 7.00),
    "AB:URBAN": (2, 1, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01),
    "AB:AIUD": (2, 1, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01),
    "201": (2, 1, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01),
    "202": (3, 0, 3.66, 5.00, 5.00, 5.00, 5.00, 4.99, 5.00),
    "203": (0, 1, 0, 0, 0, 0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def report(data):
    r = hier.hierarchy_report(data.expanded, data.years, data.labels)
    return {row["key"]: row for row in r.collect()}


def test_golden_entities(report):
    assert set(report) == set(EXPECTED)
    for key, want in EXPECTED.items():
        row = report[key]
        got = tuple(row[c] for c in ("present", "absent", "mean", "n10", "m10", "n25", "m25",
                                     "n50", "m50"))
        assert got == pytest.approx(want), key


def test_golden_bins_and_labels(report):
    ro = report["RO"]
    bins = {f"p{b}": 0 for b in range(100, 5, -5)}
    bins.update(p100=1, p95=2, p90=1, p80=2, p70=1, p50=1, p45=1, p10=1)
    assert {k: ro[k] for k in bins} == bins
    assert report["B:SECTORUL 1"]["label"] == "SECTORUL 1"
    assert report["AB:AIUD"]["label"] == "AIUD, AB"
    assert report["AB:RURAL"]["label"] == "ALBA (RURAL)"
    assert report["RO:URBAN"]["label"] == "ROMÂNIA (URBAN)"
    assert report["202"]["label"] == "Scoala C"
    assert report["AB"]["environment"] == "GLOBAL"
    assert report["AB:ALBAC"]["environment"] == "RURAL"


def test_golden_schools(data):
    schools = {r["school_id"]: r for r in data.schools.collect()}
    assert set(schools) == {101, 201, 202, 203}
    assert (schools[202]["present"], schools[202]["absent"]) == (3, 0)
    assert (schools[203]["present"], schools[203]["absent"]) == (0, 1)
    assert schools[101]["locality"] == "SECTORUL 1" and schools[101]["village"] == "SECTORUL 1"
    assert schools[101]["school_type"] == "liceu" and schools[201]["school_type"] == "liceu"
    assert schools[202]["school_type"] == "scoala"


def test_golden_regional(data):
    r = regi.regional_report(data.counts, data.schools, data.years, data.counties, "B")
    rows = {row["key"]: row for row in r.collect()}
    assert rows["RO"]["present"] == 11 and rows["RO"]["mean"] == pytest.approx(7.14)
    assert rows["RO:RURAL"]["n10"] is None and rows["RO:RURAL"]["m10"] is None
    assert rows["RO:RURAL"]["absent"] == 1
