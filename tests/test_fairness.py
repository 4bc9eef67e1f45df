"""Hidden figures, adjusted school means and rank ranges against plain computations on made-up counts."""

import random

import numpy as np
import pytest
from conftest import tables_dir
from rollcall import jobs
from rollcall.plans.disclosure import safe_report

COUNTS = "year int, county string, school_id long, cents long, cnt long"
SCHOOLS = "year int, school_id long, county string, locality string, environment string, school_type string, name string"


def made_up(seed, sizes, years=(2024,), places=(None, "A", "B", "C")):
    """Schools in few places, each with ``sizes(draw)`` present candidates and sometimes an absent one."""
    draw = random.Random(seed)
    schools, counts = [], []
    for year in years:
        for code in range(1, 41):
            schools.append((year, code, draw.choice(places), draw.choice(places), draw.choice(["URBAN", "RURAL"]),
                            draw.choice(["liceu", "scoala"]), f"school {code}"))
            counts += [(year, "X", code, draw.randint(100, 1000), 1) for _ in range(sizes(draw))]
            counts += [(year, "X", code, None, 1)] * draw.randint(0, 1)
    return schools, counts


@pytest.mark.parametrize("seed", range(3))
def test_hidden_groups_cannot_be_worked_out(spark, seed):
    schools, counts = made_up(seed, lambda draw: draw.choice([0, 1, 3, 9, 10, 11, 30]), years=(2023, 2024))
    report = safe_report(spark.createDataFrame(counts, COUNTS), spark.createDataFrame(schools, SCHOOLS))
    got = {(r["year"], r["county"], r["locality"], r["school_id"])[:r["level"] + 1]: r for r in report.collect()}

    present = {}
    named = {(c[0], c[2]) for c in counts}
    for year, code, county, locality, *_ in schools:
        if (year, code) in named:
            n = sum(c[4] for c in counts if c[0] == year and c[2] == code and c[3] is not None)
            for level in range(4):
                key = (year, county, locality, code)[:level + 1]
                present[key] = present.get(key, 0) + n
    hidden = {}

    def visit(key, below):
        hidden[key] = below
        children = sorted((k for k in present if k[:-1] == key),
                          key=lambda k: (present[k], k[-1] is not None, k[-1] or 0))
        gone = {k for k in children if 0 < present[k] < 10}
        if not below and 0 < sum(present[k] for k in gone) < 10:
            gone.add(next(k for k in children if present[k] >= 10))
        for child in children:
            visit(child, below or child in gone)

    for year in (2023, 2024):
        visit((year,), 0 < present[(year,)] < 10)
    assert {k: r["hidden"] for k, r in got.items()} == hidden
    assert {k: r["present"] for k, r in got.items()} == {k: None if hidden[k] else present[k] for k in present}
    assert all(r["mean"] is None for k, r in got.items() if hidden[k])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_laws_on_whole_tables(spark, tables):
    league = {(r["year"], r["school_id"]): r for r in jobs.school_league_table(spark, tables_dir(tables)).collect()}
    ranges = jobs.school_rank_ranges(spark, tables_dir(tables)).collect()
    assert {(r["year"], r["school_id"]): r["rank"] for r in ranges} == {k: r["rank"] for k, r in league.items()}
    assert all(1 <= r["rank_low"] <= r["rank_high"] for r in ranges)
    adjusted = jobs.school_value_added(spark, tables_dir(tables)).collect()
    assert {(r["year"], r["school_id"]) for r in adjusted} == set(league)
    for year in {r["year"] for r in adjusted}:
        rows = [r for r in adjusted if r["year"] == year]
        assert sum(r["expected"] * r["present"] for r in rows) == pytest.approx(sum(r["mean"] * r["present"] for r in rows))
