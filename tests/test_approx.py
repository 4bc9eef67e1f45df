"""Approximate queries against exact counts computed by brute force."""

from conftest import tables_dir
from sqlcheck import duck

from rollcall import jobs
from rollcall.plans.reports import SCORE_FREQUENCIES_SQL


def test_distinct_candidates_within_two_percent(spark):
    root = tables_dir("odd")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(root).sql(
        "SELECT year, county, count(*), count(DISTINCT name) FROM candidates GROUP BY ALL"
    ).fetchall()}
    got = {(r["year"], r["county"]): (r["records"], r["candidates"])
           for r in jobs.approx_distinct_candidates(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (records, distinct) in exact.items():
        assert got[k][0] == records
        assert abs(got[k][1] - distinct) <= 0.02 * distinct, k


def test_score_quantiles_meet_rank_tolerance(spark):
    root = tables_dir("odd")
    freq = {}
    for year, level, key, score, n in duck(root).sql(SCORE_FREQUENCIES_SQL).fetchall():
        freq.setdefault((year, level, key), []).append((float(score), n))
    rows = jobs.approx_score_quantiles(spark, root).collect()
    assert len(rows) == len(freq)
    for r in rows:
        scores = freq[(r["year"], r["level"], r["key"])]
        n = sum(c for _, c in scores)
        for q in (10, 25, 50, 75, 90):
            v = r[f"q{q}"]
            below = sum(c for s, c in scores if s < v)
            at_most = sum(c for s, c in scores if s <= v)
            assert any(abs(s - v) < 1e-9 for s, _ in scores)
            assert below <= (q + 1) / 100 * n + 1e-9
            assert at_most >= (q - 1) / 100 * n - 1e-9
