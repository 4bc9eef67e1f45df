"""Phrases against a plain search, and suppression of contained detections."""

import re

from rollcall.llm import licenses
from rollcall.llm.license_rules import PHRASES, license_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = {
    None: "", "": "", "no words of that kind": "",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Released under the MIT License. MIT license!\nmit\tlicense": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "submit license, vacc by": "",
    "É CC-BY é " * 300: "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "It may not be copied without permission.": "all-rights-reserved",
    "May not be distributed without the prior written permission": "all-rights-reserved",
    "FreeBSD licence": "bsd-2-clause",
    "0BSD": "bsd-0-clause",
    "word " * 30000 + "apache license": "apache",
}


def test_phrases_and_labels(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = licenses.license_report(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text, labels = list(TEXTS.items())[r.doc_id]
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text[:50]
        assert (r.first_word, r.last_word) == (min(places)[0], max(places)[0]) if places else (None, None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert r.labels == labels
        assert (r.score > 0) == bool(labels)
    assert licenses.license_report(docs.limit(0)).collect() == []


def written_out(pattern):
    """Every text that a signature describes, with one example for any word or digit."""
    pattern = pattern.replace(r"\S+", "any").replace(r"\d", "4")
    inner = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]()|(\w| )(\?)", pattern)
    if not inner:
        return {pattern}
    group, maybe, letters, _, single, _ = inner.groups()
    choices = group.split("|") if group is not None else list(letters or single)
    if maybe or single:
        choices.append("")
    return set().union(*(written_out(pattern[:inner.start()] + c + pattern[inner.end():]) for c in choices))


def test_rules_hold_their_keyword():
    rules = license_rules()
    assert len(rules) > 200
    for r in rules:
        signature = re.compile(licenses.numbered(r.pattern))
        for text in written_out(r.pattern):
            words = text.split()
            assert r.keyword in words, (r, text)
            assert signature.fullmatch("".join(f"{w}#{i} " for i, w in enumerate(words))), (r, text)
