"""Benchmark passages inside documents, found by a shift-and-verify search.

Every ten consecutive words of a benchmark item are a test string; an item of
fewer words is one test string.  The search looks at the last few bytes of a
window over the document: a shift table tells how far it may move on when no
test string has these bytes near, and a bucket of test strings is compared
directly when some have them at the window's end (Wu and Manber's method).

Null and empty texts hold no words and match nothing.  Repeated items, and items
with equal passages, all count.  Items without an id mark words as hit but are
not listed.  Documents are judged row by row, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import free_name, words_of
from rollcall.session import materialize

WINDOW_WORDS = 10
# Bytes of test strings searched for in one pass over the documents; a larger
# benchmark takes several passes, so that its tables never outgrow a worker.
BLOCK_BYTES = 24_000_000
# Test strings are searched for in groups of at least this length each, because
# the shortest one bounds how far the search can move on.
LENGTH_CLASSES = (32, 12, 1)

HITS = "struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint,item:string>>>"
HITS_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("item", pa.string())]))),
])


def passages(text: str | None, window: int = WINDOW_WORDS) -> Iterator[bytes]:
    """The test strings of one item: its words joined and enclosed by single spaces."""
    words = words_of((text or "").encode())
    for i in range(max(1, len(words) - window + 1) if words else 0):
        yield b" " + b" ".join(words[i:i + window]) + b" "


def passage_blocks(items: Iterable, block_bytes: int) -> Iterator[dict[bytes, list[str | None]]]:
    """Test strings with their items' ids, cut into blocks of bounded size; one block at least."""
    block: dict[bytes, list[str | None]] = {}
    held, cut = 0, False
    for item_id, text in items:
        for passage in passages(text):
            owners = block.setdefault(passage, [])
            if item_id not in owners:
                owners.append(item_id)
                held += len(passage)
            if held >= block_bytes:
                yield block
                block, held, cut = {}, 0, True
    if block or not cut:
        yield block


class PassageSearch:
    """Shift tables and suffix buckets of one length class of test strings."""

    def __init__(self, strings: list[bytes]):
        self.window = min(map(len, strings))
        self.suffix = min(8, max(2, self.window // 3))
        self.furthest = self.window - self.suffix + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = {}
        for s in strings:
            for end in range(self.suffix, self.window + 1):
                block, shift = s[end - self.suffix:end], self.window - end
                if shift < self.shifts.get(block, self.furthest):
                    self.shifts[block] = shift
            self.buckets.setdefault(s[self.window - self.suffix:self.window], []).append(s)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and test string of every occurrence, by start."""
        shifts, suffix, furthest, window = self.shifts.get, self.suffix, self.furthest, self.window
        end, size = window, len(text)
        while end <= size:
            block = text[end - suffix:end]
            shift = shifts(block, furthest)
            if shift:
                end += shift
                continue
            for s in self.buckets[block]:
                if text.startswith(s, end - window):
                    yield end - window, s
            end += 1


def searches(strings: Iterable[bytes]) -> list[PassageSearch]:
    classes: dict[int, list[bytes]] = {}
    for s in strings:
        classes.setdefault(next(n for n in LENGTH_CLASSES if len(s) >= n), []).append(s)
    return [PassageSearch(x) for x in classes.values()]


def _hits(words: list[bytes], tables: list[PassageSearch], owners: dict[bytes, list]) -> list[dict]:
    """Per item, the word ranges its passages cover, joined where they touch."""
    text = b" " + b" ".join(words) + b" "
    ranges: dict[str | None, list[list[int]]] = {}
    for search in tables:
        at = word = 0
        for start, passage in search.find(text):
            word += text.count(b" ", at, start)
            at = start
            last = word + passage.count(b" ") - 2
            for item in owners[passage]:
                spans = ranges.setdefault(item, [])
                if spans and spans[-1][0] <= word <= spans[-1][1] + 1:
                    spans[-1][1] = max(spans[-1][1], last)
                else:
                    spans.append([word, last])
    return [{"first": a, "last": b, "item": item} for item, spans in ranges.items() for a, b in spans]


def _search(shared: Broadcast):
    """The column function that looks for one block of test strings."""

    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        owners = shared.value
        tables = searches(owners)
        for batch in batches:
            rows = []
            for text in batch.cast(pa.binary()):
                words = words_of(text.as_py())
                rows.append({"n_words": len(words), "hits": _hits(words, tables, owners) if words and tables else []})
            yield pa.array(rows, HITS_TYPE)

    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with a last column ``passages``: number of words, and the word ranges of each item's passages.

    ``documents`` has a column ``text``; ``benchmark`` has ``item_id`` and ``text``.
    """
    found, into = documents, free_name(documents, "passages")
    items = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for i, owners in enumerate(passage_blocks(items, block_bytes)):
        shared = documents.sparkSession.sparkContext.broadcast(owners)

        search = _search(shared)
        if i == 0:
            found = found.withColumn(into, search("text"))
        else:
            found = materialize(found).withColumn(into, F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                F.concat(F.col(f"{into}.hits"), search("text")["hits"]).alias("hits")))
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = find_passages(documents, benchmark)
    into = found.columns[-1]
    return found.filter(F.size(f"{into}.hits") == 0).select(*documents.columns)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items they come from."""
    found = find_passages(documents.select("doc_id", "text"), benchmark).select("doc_id", "passages.*")
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["last"], h["last"]).alias("last"),
            (a["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(h["first"] - 1, a["last"]))).alias("n")),
        lambda a: a["n"])
    items = F.array_sort(F.array_compact(F.array_distinct(F.col("hits.item"))))
    return found.withColumns({"n_hit": covered, "items": items}).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
