"""The CSV and JSON parsers on small files written by the test.

All names, codes and scores are made up for the test; one JSON file is
deliberately truncated."""

import os
from rollcall.sources.registry_csv import parse_registry_files, physical_lines, records

FIELDS = 16


def _line(values: dict) -> str:
    cells = [""] * FIELDS
    for i, v in values.items():
        cells[i] = v
    return ",".join(cells)


def test_registry_csv_quirks(spark, scratch):
    folder = os.path.join(scratch, "2024")
    os.makedirs(folder)
    lines = [
        "EXPORT",                                   # 1 title
        "",                                         # 2 blank preamble line
        "Note",                                     # 3
        _line({1: "JUDET", 11: "COD", 13: "DENUMIRE"}),  # 4 header
        _line({1: "AB", 2: '"ALBA, IULIA"', 7: "X", 9: "URBAN", 11: "0101",
               13: '"Liceul ""Unu"""', 14: "Str. A", 15: "extra"}),          # 5
        _line({1: "AB", 2: "AIUD", 9: "RURAL", 11: "202",
               13: '"Scoala\nDoi"', 14: '""'}),                               # 6-7
        _line({1: "AB", 2: "AIUD", 9: "RURAL", 11: " 303 ", 13: " Colegiul"}),  # 8
    ]
    with open(os.path.join(folder, "scoli.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + "\r\n".join(lines) + "\r\n")
    rows = {r["line_no"]: r for r in parse_registry_files(spark, os.path.join(folder, "*.csv"))
            .collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8]
    assert rows[1]["county"] is None and rows[1]["year"] == 2024
    assert all(rows[2][c] is None for c in ("county", "name", "school_code"))
    assert rows[4]["school_code"] == "COD"
    assert rows[5]["locality"] == "ALBA, IULIA" and rows[5]["name"] == 'Liceul "Unu"'
    assert rows[5]["school_code"] == "0101" and rows[5]["address"] == "Str. A"
    assert rows[6]["name"] == "Scoala\nDoi" and rows[6]["address"] == ""
    assert rows[6]["village"] is None
    assert rows[8]["school_code"] == " 303 " and rows[8]["name"] == " Colegiul"
    first = parse_registry_files(spark, os.path.join(folder, "*.csv"), positions={"title": 0})
    assert first.where("line_no = 1").first()["title"] == "EXPORT"  # byte-order mark dropped


def test_registry_export_reads_alike_in_any_splits(spark, scratch):
    folder = os.path.join(scratch, "2024")
    os.makedirs(folder)
    lines = []
    for i in range(200):  # every third name spans lines, one of them many splits
        name = f"School {i}" + "\nand, more" * (60 if i == 90 else i % 3)
        lines.append(_line({1: "AB", 11: str(i), 13: f'"{name}"'}))
    with open(os.path.join(folder, "scoli.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + "\r\n".join(lines) + "\r\n")
    read = lambda: sorted(map(str, parse_registry_files(spark, folder).collect()))
    whole = read()
    assert len(whole) == 200
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "300")
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        assert read() == whole
    finally:
        spark.conf.set(setting, before)


def test_registry_records_are_glued_across_pieces(spark, scratch):
    path = os.path.join(scratch, "scoli.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a\n"b\nb\nb\nb\nb\nb\nb"\n\nc,"d\nd"\ne\n')
    found = records(physical_lines(spark, path), piece_lines=2).select("line_no", "text")
    assert {tuple(r) for r in found.collect()} == {
        (1, "a"), (2, '"b\nb\nb\nb\nb\nb\nb"'), (9, ""), (10, 'c,"d\nd"'), (12, "e")}
    # Every window is bounded, whatever the size of the file.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("piece" in line for line in plan.splitlines() if "row_number()" in line)
