"""Text cleaning for codes copied out of spreadsheets and JSON files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_digit_run(c: Column | str) -> Column:
    """True when the text is a non-empty run of ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(r"^[0-9]+$")


def digits_to_long(c: Column | str) -> Column:
    """A code as a long after stripping white space; NULL unless it is all digits."""
    return F.regexp_extract(_col(c), r"^\s*([0-9]+)\s*\z", 1).try_cast("long")
