"""Helpers the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps A-Z to a-z and every ASCII byte that is no letter or digit to a space;
# bytes of non-ASCII characters stay, so words keep their accents.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

# The same characters as a regular expression: one that can be part of a word.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if the table has such a column already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[starts[k]:starts[k] + lengths[k]]`` for k in ``order``."""
    n = lengths[order]
    first = np.cumsum(n) - n
    return values[np.repeat(starts[order] - first, n) + np.arange(int(n.sum()))]


def pieces_of(array: pa.Array, limit: int):
    """Cut a list or string array into slices of about ``limit`` elements or bytes, a row at least."""
    ends = np.frombuffer(array.buffers()[1], dtype=np.int32)[array.offset:array.offset + len(array) + 1]
    at = 0
    while at < len(array):
        to = int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(array))
        yield array.slice(at, to - at)
        at = to
