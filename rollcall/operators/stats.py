"""Attendance, mean, exact top shares and histogram from a frequency table.

Input rows are ``(entity..., cents, cnt)``: how many candidates of an entity
have a score of ``cents`` hundredths, with ``cents`` NULL for absentees.  Since
scores sit on a 0.01 grid, an entity has at most ~1,000 rows however many
candidates it has, so a window per entity is small even for the country.

Top share of p percent for an entity with n present candidates:

    k     = greatest(min_rows, (n * p + 50) div 100)        halves round up
    take  = greatest(0, least(cnt, k - above))              above: count of better scores
    n<p>  = least cents with take > 0                       the k-th best score
    m<p>  = half_up(sum(take * cents), k)                   mean of the best k

Ties at the boundary are split: only as many tied scores as fit into k count.
The method is exact for any value on a fixed grid; the window holds as many
rows as the entity has distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import exact_div, half_up, score_bin


def _present_cnt() -> Column:
    return F.when(F.col("cents").isNotNull(), F.col("cnt")).otherwise(F.lit(0))


def with_share_takes(freq: DataFrame, entity: list[str], shares=C.TOP_SHARES,
                     min_rows: int = 1) -> DataFrame:
    """Add ``_k<p>`` and ``_take<p>`` to each frequency row (one window per entity)."""
    ordered = Window.partitionBy(*entity).orderBy(F.col("cents").desc_nulls_last())
    above = F.coalesce(
        F.sum(_present_cnt()).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    n = F.sum(_present_cnt()).over(Window.partitionBy(*entity))
    df = freq.withColumns({"_above": above, "_n": n})
    cols = {}
    for p in shares:
        k = F.greatest(F.lit(min_rows).cast("long"), exact_div(F.col("_n") * p + 50, F.lit(100)))
        cols[f"_k{p}"] = k
    df = df.withColumns(cols)
    takes = {
        f"_take{p}": F.greatest(F.lit(0), F.least(_present_cnt(), F.col(f"_k{p}") - F.col("_above")))
        for p in shares
    }
    return df.withColumns(takes)


def share_aggregates(shares=C.TOP_SHARES) -> list[Column]:
    """Per entity ``n<p>_c`` and ``m<p>_c`` in cents (NULL when k is 0 or n is 0)."""
    out = []
    for p in shares:
        take = F.col(f"_take{p}")
        out.append(F.min(F.when(take > 0, F.col("cents"))).alias(f"n{p}_c"))
        out.append(half_up(F.sum(take * F.col("cents")), F.max(f"_k{p}")).alias(f"m{p}_c"))
    return out


def count_aggregates() -> list[Column]:
    """present, absent and the sum of present cents."""
    pc = _present_cnt()
    return [
        F.sum(pc).alias("present"),
        F.sum(F.when(F.col("cents").isNull(), F.col("cnt")).otherwise(F.lit(0))).alias("absent"),
        F.sum(pc * F.coalesce(F.col("cents"), F.lit(0))).alias("sum_cents"),
    ]


def bin_aggregates(bins=C.BINS) -> list[Column]:
    """One count column ``p<B>`` per fixed bin (scores outside them are not counted)."""
    b = score_bin("cents")
    return [F.sum(F.when(b == B, _present_cnt()).otherwise(F.lit(0))).alias(f"p{B}") for B in bins]


def score_statistics(freq: DataFrame, entity: list[str], shares=C.TOP_SHARES,
                     min_rows: int = 1, bins=C.BINS, extra: list[Column] | None = None,
                     with_bins: bool = True) -> DataFrame:
    """One row per entity: present, absent, sum_cents, n<p>_c, m<p>_c and bins.

    The window and the final aggregate share one partitioning by entity, so
    there is a single shuffle after the frequency table.
    """
    df = with_share_takes(freq, entity, shares, min_rows)
    aggs = count_aggregates() + share_aggregates(shares)
    if with_bins:
        aggs += bin_aggregates(bins)
    return df.groupBy(*entity).agg(*aggs, *(extra or []))


def to_score_double(cents: Column | str) -> Column:
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / 100


def mean_of(sum_cents: Column | str, n: Column | str) -> Column:
    """Mean in score units, rounded half up to 0.01; NULL when n is 0."""
    return to_score_double(half_up(sum_cents, n))
