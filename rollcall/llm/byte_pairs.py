"""Byte-level byte-pair encoding and decoding of whole texts.

Spark splits each text into words by the vocabulary's split pattern.  In every
partition, DuckDB then encodes the distinct words: a recursive query unnests
each word's tokens to position rows, joins neighbouring pairs to the merge
table, and contracts the leftmost pair of least rank until no pair merges.
Decoding joins token positions to the vocabulary and concatenates the bytes by
an ordered aggregate, once for each distinct run of tokens.

Null texts encode to no tokens, and null or empty token lists decode to no bytes.
Every row is encoded by itself, repeated rows alike.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import pieces_of, spread

# The split pattern of the byte-level vocabularies, with white space named by its
# Unicode property because Java's \s is ASCII only.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

# Words or token runs handled at once, and bytes of their results that a Python worker
# remembers for each vocabulary, with what Python needs for each of them.
SLICE_ITEMS = 200_000
REMEMBERED_BYTES = 64 << 20
ITEM_BYTES = 150
# A recursive query keeps every state of its words, which grows with the square
# of their length: longer words are merged by a heap, and a query's words have
# this many squared bytes together.
LONG_WORD = 128
QUERY_STATES = 1 << 23

# Words are token lists; neighbouring tokens become rows, the merge table ranks
# them, and each word contracts its leftmost pair of least rank.
ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT word, ids, true AS merging FROM new_words
    UNION ALL
    SELECT s.word,
           CASE WHEN best.pair IS NULL THEN s.ids
                ELSE s.ids[:(best.pair & 1048575)::INT - 1]
                     || [(best.pair >> 20)::INT]
                     || s.ids[(best.pair & 1048575)::INT + 2:] END,
           best.pair IS NOT NULL
    FROM (SELECT * FROM state WHERE merging) s
    LEFT JOIN (
        SELECT word, min((merged::BIGINT << 20) | position) AS pair
        FROM (SELECT word, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b,
                     unnest(range(1, len(ids))) AS position
              FROM state WHERE merging)
        JOIN merges ON neighbours = (a::BIGINT << 20) | b
        GROUP BY word
    ) best USING (word)
)
SELECT ids FROM state WHERE NOT merging ORDER BY word
"""

DECODE_SQL = """
SELECT string_agg(piece, '' ORDER BY position) AS text
FROM (SELECT run, unnest(ids) AS id, unnest(range(len(ids))) AS position FROM new_runs)
JOIN vocabulary USING (id)
GROUP BY run ORDER BY run
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id.  A pair of tokens merges if its bytes are a token, lowest id first."""

    tokens: tuple[bytes, ...]

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens)}

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(b"".join(base64.b64encode(t) + b"\n" for t in self.tokens)).hexdigest()

    def merges(self) -> pa.Table:
        ranks = self.ranks
        rows = [
            ((ranks[token[:i]] << 20) | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs = np.array(rows, dtype=np.int64).reshape(-1, 2)
        return pa.table({"neighbours": pairs[:, 0], "merged": pairs[:, 1].astype(np.int32)})

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, by a heap of its pairs."""
        parts = [word[i:i + 1] for i in range(len(word))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        ranks = self.ranks

        def pair(i: int) -> tuple[int, int, bytes] | None:
            both = parts[i] + parts[after[i]] if after[i] < len(parts) else b""
            return (ranks[both], i, both) if both in ranks else None

        heap = [p for i in range(len(parts)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, b"", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(heap, p)
        return [ranks[p] for p in parts if p]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A rank file: base64 token and rank on each line, ranks from 0.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names; only the calling process reads it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        rows = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return Vocabulary(tuple(token for _, token in rows))


class Memory(dict[bytes, bytes]):
    """Results by item, up to a number of bytes; the first items seen are mostly the frequent ones."""

    def __init__(self):
        super().__init__()
        self.left = REMEMBERED_BYTES

    def add(self, found: dict[bytes, bytes]) -> None:
        for item, result in found.items():
            self.left -= len(item) + len(result) + ITEM_BYTES
            if self.left < 0:
                break
            self[item] = result


# What this Python worker has encoded and decoded, by task kind and vocabulary.
_known: dict[tuple[str, str], Memory] = {}


def _results(kind: str, vocabulary: str, items: pa.Array, solve) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated results of distinct items as bytes, and each one's length."""
    known = _known.setdefault((kind, vocabulary), Memory())
    keys = items.to_pylist()
    new = [k for k in keys if k not in known]
    found = dict(zip(new, solve(new), strict=True)) if new else {}
    values = [found[k] if k in found else known[k] for k in keys]
    if known.left > 0:
        known.add(found)
    lengths = np.fromiter(map(len, values), dtype=np.int64, count=len(values))
    return np.frombuffer(b"".join(values), dtype=np.uint8), lengths


def _row_ends(array: pa.Array) -> np.ndarray:
    """Element offsets of a list array's rows from 0; null rows are empty."""
    return np.concatenate([[0], np.cumsum(np.asarray(
        array.value_lengths().fill_null(0), dtype=np.int64))])


class Coder:
    """Encodes and decodes Arrow columns in one Python worker, with one small database."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.db.register("merge_rows", vocabulary.merges())
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        # One character for each byte, so that the database can aggregate any bytes as text.
        self.db.register("vocabulary_rows", pa.table({
            "id": np.arange(len(vocabulary.tokens), dtype=np.int32),
            "piece": [token.decode("latin-1") for token in vocabulary.tokens],
        }))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")
        self.byte_ids = np.array([vocabulary.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.opens = np.array([token[:1] == b" " for token in vocabulary.tokens])

    def _merge(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), dtype=np.int32, count=len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        self.db.register("new_words", pa.table({
            "word": np.arange(len(words), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
        }))
        return [np.asarray(x, dtype=np.int32).tobytes() for x in self.db.execute(ENCODE_SQL).fetchnumpy()["ids"]]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ranks = self.vocabulary.ranks
        done: dict[bytes, bytes] = {}
        waiting, states = [], 0
        for word in words:
            if word in ranks:
                done[word] = np.int32(ranks[word]).tobytes()
            elif len(word) > LONG_WORD:
                done[word] = np.array(self.vocabulary.merge_long(word), dtype=np.int32).tobytes()
            else:
                waiting.append(word)
                states += len(word) ** 2
                if states > QUERY_STATES:
                    done.update(zip(waiting, self._merge(waiting), strict=True))
                    waiting, states = [], 0
        if waiting:
            done.update(zip(waiting, self._merge(waiting), strict=True))
        return [done[w] for w in words]

    def _decode_runs(self, runs: list[bytes]) -> list[bytes]:
        ends = np.concatenate([[0], np.cumsum([len(r) // 4 for r in runs])]).astype(np.int32)
        self.db.register("new_runs", pa.table({
            "run": np.arange(len(runs), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(runs), dtype=np.int32))),
        }))
        return [x.encode("latin-1") for x in self.db.execute(DECODE_SQL).fetchnumpy()["text"]]

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Token ids of rows that are lists of words, slice by slice."""
        for rows in pieces_of(texts, SLICE_ITEMS):
            words = rows.flatten().cast(pa.binary()).dictionary_encode()
            data, lengths = _results("encode", self.vocabulary.digest, words.dictionary, self._encode_words)
            ids, lengths = data.view(np.int32), lengths // 4
            order = np.asarray(words.indices)
            id_ends = np.concatenate([[0], np.cumsum(lengths[order])])[_row_ends(rows)]
            yield pa.ListArray.from_arrays(
                pa.array(id_ends.astype(np.int32)),
                pa.array(spread(ids, np.cumsum(lengths) - lengths, lengths, order)))

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """The bytes of rows that are lists of token ids, slice by slice."""
        for rows in pieces_of(ids, SLICE_ITEMS):
            flat = np.ascontiguousarray(rows.flatten(), dtype=np.int32)
            row_ends = _row_ends(rows)
            # A run starts with each row and at each token that starts with a space.
            first = self.opens[flat]
            first[row_ends[:-1][row_ends[:-1] < len(flat)]] = True
            starts = np.append(np.flatnonzero(first), len(flat))
            runs = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
                None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(flat)]).dictionary_encode()
            data, lengths = _results("decode", self.vocabulary.digest, runs.dictionary, self._decode_runs)
            order = np.asarray(runs.indices)
            ends = np.concatenate([[0], np.cumsum(lengths[order])])[np.searchsorted(starts, row_ends)]
            yield pa.Array.from_buffers(pa.binary(), len(rows), [
                None, pa.py_buffer(ends.astype(np.int32)),
                pa.py_buffer(spread(data, np.cumsum(lengths) - lengths, lengths, order))])


def _whole(parts: Iterator[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array([], kind), *parts])


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each text as an array of integers."""

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(vocabulary)
        for batch in batches:
            yield _whole(coder.encode(batch), pa.list_(pa.int32()))

    return encode_words(_words(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that arrays of token ids stand for."""

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(vocabulary)
        for batch in batches:
            yield _whole(coder.decode(batch), pa.binary())

    return decode_ids(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` of each text and the bytes ``decoded`` from them, both by the same Python worker."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(vocabulary)
        for batch in batches:
            ids = _whole(coder.encode(batch), pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([ids, _whole(coder.decode(ids), pa.binary())], ["ids", "decoded"])

    return there_and_back(_words(text))


def token_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    coded = documents.select("doc_id", round_trip(F.col("text"), vocabulary).alias("t")).select("doc_id", "t.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
