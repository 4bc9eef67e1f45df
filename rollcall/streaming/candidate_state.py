"""Candidates of a stream: what each micro-batch brings, and how it changes the score counts.

A micro-batch stores the state of the candidates it carries (see
:func:`rollcall.operators.candidates.candidate_state`).  Merged with what earlier
batches stored for the same candidates, it gives the clean row that each of them
contributed before and the one that it contributes now.  Their difference is the
batch's change of the score counts: folding all changes gives the counts of
cleaning every record at once, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.candidates import clean_from_state, merge_states
from rollcall.operators.schools import COUNT_KEY, score_cents

DELTA_SCHEMA = "year int, county string, school_id long, cents long, cnt long"
KEY = ["year", "name"]


def score_count_deltas(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """Changes of the score counts by a batch, from the states of earlier batches and its own.

    ``arrived`` has one row for each candidate; ``earlier`` may have several.
    """
    stored = merge_states(earlier.join(arrived.select(*KEY), KEY, "left_semi")).select(
        *KEY, F.col("hi").alias("old_hi"), F.col("lo").alias("old_lo"))
    now = F.struct(F.lit(1).alias("sign"), F.greatest("hi", "old_hi").alias("hi"), F.least("lo", "old_lo").alias("lo"))
    before = F.struct(F.lit(-1).alias("sign"), F.col("old_hi").alias("hi"), F.col("old_lo").alias("lo"))
    sides = arrived.join(stored, KEY, "left").select(*KEY, F.inline(F.array(now, before))).where(F.col("hi").isNotNull())
    return (score_cents(clean_from_state(sides, "sign"), "sign")
            .groupBy(*COUNT_KEY).agg(F.sum("sign").alias("cnt")).where(F.col("cnt") != 0))


def fold_deltas(deltas: DataFrame) -> DataFrame:
    """Score counts (year, county, school_id, cents, cnt) from stored deltas."""
    return deltas.groupBy(*COUNT_KEY).agg(F.sum("cnt").alias("cnt")).where(F.col("cnt") != 0)
