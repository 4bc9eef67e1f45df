"""Archives as an exact round trip, with the shared payloads of small made-up pages."""

import hashlib

from rollcall.llm import archives


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CAPTURES", 3)
    big, bigger = "<p>é</p>" * 120, "x" * 300_000
    pages = [
        (1, "http://B.example.com/x?q=1#top", big), (2, "http://a.example.com/", big), (3, None, None), (4, "", ""),
        (5, "no scheme", "small"), (6, "http://a.example.com/", "small"), (7, "http://a.example.com/\r\nX: y", bigger),
        (8, "http://a.example.com/", big), (9, "https://é.org", bigger + "y"),
        *[(i, "http://hot.example.com/", f"page {i}\r\n\r\n") for i in range(20, 60)],
    ]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    got = {r.page_id: tuple(r)[1:] for r in archives.capture_report(table).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = max(i for i, _, h in pages if h == html)
        revisit = len(data) >= 1000 and same != page_id
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                                same if revisit else None)
    assert archives.capture_report(table.limit(0)).collect() == []


def test_repeated_rows_are_records_of_their_own(spark):
    table = spark.createDataFrame([(1, "http://a.org/", "z" * 2000)] * 3, "page_id long, url string, html string")
    assert [r.record_type for r in archives.capture_report(table).collect()] == ["response"] * 3


def test_keys_sort_sites_together():
    assert archives.url_key("https://Blog.Example.com/A?b#c") == "com,example,blog)/A?b"
    assert archives.url_key("http://example.com") == "com,example)/"
    assert archives.url_key(None) == ""
