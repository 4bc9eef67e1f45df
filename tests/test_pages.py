"""Pages of places on a small made-up report, as they are written."""

import glob
import json
import os

from pyspark.sql import functions as F
from rollcall.plans.pages import export_pages, place_pages, read_links, school_localities
from rollcall.sources.reports import REPORT_SCHEMA


def test_pages_link_places(spark, scratch):
    means = {(0, "RO"): 7.0, (0, "RO:URBAN"): 7.0, (1, "A"): 7.0, (1, "A:RURAL"): 7.0, (2, "A:Y"): 6.0,
             (2, "A:X"): 6.0, (2, "B:Z"): 9.0, (3, "1"): 5.0, (3, "2"): 8.0, (3, "3"): 9.0}
    keys = spark.createDataFrame([(2024, *k, m) for k, m in means.items()], "year int, level int, key string, mean double")
    report = keys.select(*[F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in REPORT_SCHEMA])
    # School 1 has as many candidates in X as in Y, school 2 more in Y, and 3 is in a place without a page.
    counts = spark.createDataFrame(
        [(2024, "A", 1, "Y", 2), (2024, "A", 1, "X", 1), (2024, "A", 1, "X", 1), (2024, "A", 2, "X", 1),
         (2024, "A", 2, "Y", 3), (2024, None, 3, None, 1)], "year int, county string, school_id long, locality string, cnt long")
    export_pages(place_pages(report, school_localities(counts)), scratch)

    links = {r["key"]: (r["parent_key"], r["path"], r["children"]) for r in read_links(spark, scratch).collect()}
    assert links == {
        "RO": (None, ["RO"], ["A"]), "A": ("RO", ["RO", "A"], ["A:X", "A:Y"]),
        "A:X": ("A", ["RO", "A", "A:X"], ["1"]), "A:Y": ("A", ["RO", "A", "A:Y"], ["2"]), "B:Z": (None, ["B:Z"], []),
        "1": ("A:X", ["RO", "A", "A:X", "1"], []), "2": ("A:Y", ["RO", "A", "A:Y", "2"], []), "3": (None, ["3"], [])}

    files = glob.glob(os.path.join(scratch, "year=2024", "*.json"))
    page = next(p for f in files for p in map(json.loads, open(f, encoding="utf-8")) if p["key"] == "A")
    assert page["report"]["mean"] == 7.0 and [c["mean"] for c in page["children"]] == [6.0, 6.0]

    packed = os.path.join(scratch, "packed")
    export_pages(place_pages(report, school_localities(counts)), packed, compression="gzip")
    assert glob.glob(os.path.join(packed, "year=2024", "*.json.gz"))
    assert {r["key"]: (r["parent_key"], r["path"], r["children"]) for r in read_links(spark, packed).collect()} == links
