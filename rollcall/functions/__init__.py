"""Column expressions shared by the operators."""

from rollcall.functions.numeric import (
    cents_of,
    exact_div,
    half_up,
    mark,
    percent_half_up,
    score_bin,
    to_score,
)
from rollcall.functions.text import digits_to_long, is_digit_run, strip_space

__all__ = [
    "cents_of",
    "digits_to_long",
    "exact_div",
    "half_up",
    "is_digit_run",
    "mark",
    "percent_half_up",
    "score_bin",
    "strip_space",
    "to_score",
]
