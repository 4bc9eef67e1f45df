"""Encoding against an independent encoder, and decoding as an exact round trip."""

import hashlib

import tiktoken
from pyspark.sql import functions as F
from rollcall.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n", "Hello  world\n\n  it's 2024, isn't it?", "été   naïve — “quotes” 🙂🙂", "a b  c\x1c\x1dd",
    "=" * 500 + "word" * 300, "\x00\x01 nul", "repeat me", "repeat me", "汉字 и кириллица  ", "x\t\t y\r\n",
]


def test_matches_reference_encoder_and_round_trips(spark):
    vocabulary = byte_pairs.read_vocabulary()
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in byte_pairs.token_digests(docs, vocabulary).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = other.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_vocabularies_of_one_size_give_their_own_tokens(spark):
    """A second vocabulary with the first one's tokens in another order, on the same workers."""
    first = byte_pairs.read_vocabulary()
    second = byte_pairs.Vocabulary((*first.tokens[:256], *reversed(first.tokens[256:])))
    docs = spark.createDataFrame([("Hello world, it is the same text",)], "text string").coalesce(1)
    for vocabulary in (first, second, first):
        other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
        row = docs.select("text", byte_pairs.encode(F.col("text"), vocabulary).alias("ids")).select(
            "text", "ids", byte_pairs.decode(F.col("ids"), vocabulary).alias("back")).first()
        assert row["ids"] == other.encode_ordinary(row["text"])
        assert row["back"].decode() == row["text"]


def test_long_words_merge_like_short_ones():
    vocabulary = byte_pairs.read_vocabulary()
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for word in ("internationalization" * 20, "abab" * 200, "z" * 999):
        assert vocabulary.merge_long(word.encode()) == other.encode_ordinary(word)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.token_digests(docs, byte_pairs.read_vocabulary()).collect() == []
