"""Rules, boundaries and weights of the address filter."""

import random
import re

from rollcall.llm.url_filter import SOFT_TERMS, STRICT_TERMS, VOCABULARY, judge_urls

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme example.com/en/": ("", "", None, "allow"),
    "http://WWW.Example.com/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "https://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://x.net/fr/casino": ("x.net", "/fr/casino", "net/fr/", "block"),
    "https://x.net/de/#://y": ("x.net", "/de/", None, "allow"),
    "https://spam-farm.example.org/en/7": ("spam-farm.example.org", "/en/7", None, "block"),
    "https://spamalot.org/essex": ("spamalot.org", "/essex", None, "allow"),
    "https://a.org/free/free/free": ("a.org", "/free/free/free", None, "allow"),
    "https://a.org/free-poker-BONUS": ("a.org", "/free-poker-BONUS", None, "block"),
    "https://a.org/conference/slots": ("a.org", "/conference/slots", None, "allow"),
    "https://a.org/Sportwetten/gratis/bonus": ("a.org", "/Sportwetten/gratis/bonus", None, "block"),
    "https://a.org/farmacia": ("a.org", "/farmacia", None, "allow"),
    "https://é.org/" + "a" * 50000: ("é.org", "/" + "a" * 50000, None, "allow"),
}


def test_verdicts(spark):
    rows = [(i, url, "x") for i, url in enumerate(CASES)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] == list(CASES.values())[r.page_id]


def test_terms_match_a_plain_search(spark):
    rng = random.Random(5)
    parts = [*VOCABULARY, "news", "e", "1", "é"]
    urls = ["http://a.org/" + "".join(rng.choice(parts) + rng.choice(["", "-", "/", "_", "S"]) for _ in range(6))
            for _ in range(300)]
    strict, soft = set(STRICT_TERMS), set(SOFT_TERMS)
    assert not strict & soft
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for r in got:
        url = urls[r.page_id].lower()
        found = {t for t in VOCABULARY if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", url)}
        assert r.terms == sorted(found)
        assert r.verdict == ("block" if found & strict or len(found & soft) >= 3 else "allow")


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
