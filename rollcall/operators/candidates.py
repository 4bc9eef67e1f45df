"""Published candidate records -> one clean row per candidate and year.

A county file may be published more than once: records repeat exactly, a later
record corrects an earlier one, and rarely two records at the same time
disagree.  The clean table keeps, per (year, name), the record with the latest
publication time; candidates whose latest records disagree are quarantined.

The choice is a single aggregation over the records of each candidate:

    hi = max(struct(published_at, fields...))     latest time, greatest record
    lo = min(struct(-published_at, fields...))    latest time, least record

The latest records agree exactly when ``hi`` and ``lo`` carry equal fields.
Both are associative, so the same state merges batches and restarts
(see :func:`merge_states`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import conventions as C
from rollcall.functions import cents_of, digits_to_long, half_up, mark, to_score
from rollcall.session import materialize

# Raw fields compared to tell copies from conflicting records.
RECORD_FIELDS = ("source_file", "county", "schoolCode", "mev",
                 "ri", "ra", "rf", "mi", "ma", "mf", "lmi", "lma", "lmf")
MARK_FIELDS = ("ri", "ra", "rf", "mi", "ma", "mf", "lmi", "lma", "lmf")
TEXT_FIELDS = ("source_file", "county", "schoolCode")
PACKED_FIELDS = ("mev",) + MARK_FIELDS
PACKED_COLUMNS = ("marks", "more_marks")
# Columns that tell a record from others once its marks are packed.
COMPARED_COLUMNS = TEXT_FIELDS + PACKED_COLUMNS + ("other_marks",)

CLEAN_COLUMNS = ("year", "candidate_id", "county", "school_id", "score",
                 "romanian", "maths", "mother_tongue",
                 "initial_romanian", "initial_maths", "initial_mother_tongue")


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def read_candidates(raw: DataFrame) -> DataFrame:
    """Every record, typed: marks as decimal(4,2), school code as a number or NULL."""
    return raw.select(
        "year", "source_file", "published_at",
        F.col("name").alias("candidate_id"), "county",
        digits_to_long("schoolCode").alias("school_id"),
        to_score("mev").alias("score"),
        *[mark(c).alias(c) for c in MARK_FIELDS],
    )


def resolved_marks(initial: Column, final: Column, subject: str) -> list[Column]:
    """Effective mark and the initial mark kept beside it.

    A final mark that is neither NULL nor 0 wins, even when lower, and the
    initial mark is kept; otherwise the initial mark stands and the kept
    initial is NULL.
    """
    appealed = F.coalesce(final != 0, F.lit(False))
    return [
        F.when(appealed, final).otherwise(initial).alias(subject),
        F.when(appealed, initial).alias(f"initial_{subject}"),
    ]


def resolve_appeals(raw: DataFrame) -> DataFrame:
    """Effective subject marks of every record (repeats kept)."""
    cols = []
    for subject, ini, _appeal, fin in C.SUBJECTS:
        cols += resolved_marks(mark(ini), mark(fin), subject)
    return raw.select("year", F.col("name").alias("candidate_id"), "published_at", *cols)


def audit_appeals(raw: DataFrame) -> DataFrame:
    """Records whose appeal and final marks disagree in some subject (NULL counts as 0)."""

    def differs(value: Callable[[str], Column]) -> Column:
        return reduce(Column.__or__, [F.coalesce(value(appeal), F.lit(0)) != F.coalesce(value(fin), F.lit(0))
                                      for _subject, _ini, appeal, fin in C.SUBJECTS])

    # Equal values give equal marks, so only the few others are made into marks.
    return raw.where(differs(F.col)).where(differs(mark)).select(
        "year", "source_file", "published_at", F.col("name").alias("candidate_id"),
        *[mark(c).alias(c) for c in ("ra", "rf", "ma", "mf", "lma", "lmf")],
    )


def _slot(c: str) -> Column:
    """A mark on the 0.01 grid as a number from 1 to 4095, else 0."""
    cents = F.rint(F.col(c) * 100)
    return F.when(cents.between(0, 4094) & (cents / 100 == F.col(c)), cents + 1).otherwise(0).cast("long")


def _packed_marks() -> list[Column]:
    """The score and marks of a record in two numbers, five in each with 12 bits for one.

    A record with a value off the grid has all its values in ``other_marks`` instead, so
    equal records, and only those, have equal columns.
    """
    fits = reduce(Column.__and__, [F.col(c).isNull() | (_slot(c) > 0) for c in PACKED_FIELDS])
    packed = [reduce(Column.bitwiseOR, [F.shiftleft(_slot(c), 12 * i) for i, c in enumerate(part)])
              for part in (PACKED_FIELDS[:5], PACKED_FIELDS[5:])]
    return [*[F.when(fits, p).alias(c) for p, c in zip(packed, PACKED_COLUMNS, strict=True)],
            F.when(~fits, F.array(*PACKED_FIELDS)).alias("other_marks")]


def _unpacked(c: str, record: str = "") -> Column:
    """A field of a record whose marks are packed; ``record`` is the prefix of its columns."""
    if c not in PACKED_FIELDS:
        return F.col(record + c)
    i = PACKED_FIELDS.index(c)
    slot = F.shiftright(record + PACKED_COLUMNS[i // 5], 12 * (i % 5)).bitwiseAND(F.lit(4095))
    return F.coalesce(F.when(slot > 0, (slot - 1) / 100), F.get(record + "other_marks", F.lit(i)))


def _by_candidate(raw: DataFrame, *more: str) -> DataFrame:
    """Named records with packed marks, those of a candidate together.

    Few candidates have several records, so aggregating before the shuffle would sort
    every record twice and send two copies of most.  Marks are packed because they would
    take most of the room, both in the shuffle and in the sort after it.  The number of
    partitions is given, for adaptive execution would join them by their compressed size
    and leave more records to a task than it can sort in memory.
    """
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (raw.where(F.col("name").isNotNull())
            .select("year", "name", "published_at", *TEXT_FIELDS, *_packed_marks(), *more)
            .repartition(partitions, "year", "name"))


def _record_state(fields: list[Column] | None = None) -> list[Column]:
    """``hi`` and ``lo`` of a single record."""
    fields = [F.col(c) for c in RECORD_FIELDS] if fields is None else fields
    return [F.struct(F.col("published_at").alias("ts"), *fields).alias("hi"),
            F.struct((-_micros("published_at")).alias("neg_ts"), *fields).alias("lo")]


def record_states(raw: DataFrame) -> DataFrame:
    """Each named record as the state of its candidate, for :func:`merge_states` to fold."""
    return raw.where(F.col("name").isNotNull()).select("year", "name", *_record_state())


def candidate_state(raw: DataFrame, *more: str) -> DataFrame:
    """Mergeable per-candidate state: (year, name, hi, lo).

    Rows without a name are left out (they go to quarantine).  With columns ``more``, a
    candidate has a state for each of their values.
    """
    hi, lo = _record_state([_unpacked(c).alias(c) for c in RECORD_FIELDS])
    return (
        _by_candidate(raw, *more)
        .groupBy("year", "name", *more)
        .agg(F.max(hi).alias("hi"), F.min(lo).alias("lo"))
    )


def latest_records(raw: DataFrame) -> DataFrame:
    """The latest record of each named candidate: (year, name, hi, lo), with packed marks.

    ``lo`` is null unless the latest records disagree.  So a stored table has the fields of
    most candidates once and not twice, in a few columns, and tells at once who is clean.
    Unlike a candidate state it can't be merged with others.
    """
    fields = [F.col(c) for c in COMPARED_COLUMNS]
    hi, lo = _record_state(fields)
    return (_by_candidate(raw).groupBy("year", "name").agg(F.max(hi).alias("hi"), F.min(lo).alias("lo"))
            .select("year", "name", "hi", F.when(state_conflict(COMPARED_COLUMNS), F.col("lo")).alias("lo")))


def state_of_latest(latest: DataFrame) -> DataFrame:
    """The latest records with the columns of a candidate state, for what reads single fields."""
    same = F.struct((-_micros("hi.ts")).alias("neg_ts"), *[F.col(f"hi.{c}") for c in COMPARED_COLUMNS])
    fields = {s: [_unpacked(c, f"{s}.").alias(c) for c in RECORD_FIELDS] for s in ("hi", "lo")}
    return latest.withColumn("lo", F.coalesce("lo", same)).select(
        "year", "name", F.struct("hi.ts", *fields["hi"]).alias("hi"), F.struct("lo.neg_ts", *fields["lo"]).alias("lo"))


def merge_states(*states: DataFrame) -> DataFrame:
    """Fold several candidate states into one (associative, idempotent)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return (union.repartition("year", "name").groupBy("year", "name")
            .agg(F.max("hi").alias("hi"), F.min("lo").alias("lo")))


def _fields(s: str, fields: tuple[str, ...] = RECORD_FIELDS) -> Column:
    return F.struct(*[F.col(f"{s}.{c}") for c in fields])


def state_conflict(fields: tuple[str, ...] = RECORD_FIELDS) -> Column:
    """True when the latest records of a candidate disagree."""
    return ~_fields("hi", fields).eqNullSafe(_fields("lo", fields))


def clean_from_state(state: DataFrame, *more: str) -> DataFrame:
    """The clean candidate table from a candidate state, with columns ``more`` of the state kept."""
    return _clean_records(state.where(~state_conflict()), *more)


def clean_from_latest(latest: DataFrame) -> DataFrame:
    """The clean candidate table from :func:`latest_records`."""
    return _clean_records(state_of_latest(latest.where(F.col("lo").isNull())))


def _clean_records(kept: DataFrame, *more: str) -> DataFrame:
    cols = [
        "year",
        F.col("name").alias("candidate_id"),
        F.col("hi.county").alias("county"),
        digits_to_long("hi.schoolCode").alias("school_id"),
        to_score("hi.mev").alias("score"),
    ]
    marks = []
    for subject, ini, _appeal, fin in C.SUBJECTS:
        marks += resolved_marks(mark(f"hi.{ini}"), mark(f"hi.{fin}"), subject)
    return kept.select(*cols, *marks, *more)


def load_candidates(raw: DataFrame) -> DataFrame:
    """One clean row per (year, candidate_id): latest record, appeals resolved."""
    return clean_from_latest(latest_records(raw))


def conflicting_keys(state: DataFrame) -> DataFrame:
    return state.where(state_conflict()).select("year", "name")


def conflicting_in_latest(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("lo").isNotNull()).select("year", "name")


def quarantine_candidates(raw: DataFrame, conflicting: DataFrame | None = None) -> DataFrame:
    """Records the load leaves out: 'no_name', or 'conflict' for every row of a
    candidate whose latest records disagree (``conflicting``, by year and name).

    The few conflicting candidates are stored first: their size then tells Spark whether
    to send them to the records, which spares a shuffle of all records.
    """
    conflicting = materialize(conflicting_in_latest(latest_records(raw)) if conflicting is None else conflicting)
    cols = ["year", "source_file", "published_at", "name", "county", "schoolCode", "mev"]
    unnamed = raw.where(F.col("name").isNull()).select(*cols, F.lit("no_name").alias("reason"))
    conflicts = (
        raw.join(conflicting, ["year", "name"], "left_semi")
        .select(*cols, F.lit("conflict").alias("reason"))
    )
    return unnamed.unionByName(conflicts)


def present_candidates(clean: DataFrame) -> DataFrame:
    """Candidates who sat the exam: score > 0 (0, negative and NULL are absent)."""
    return clean.where(F.col("score") > 0).select(
        "year", "candidate_id", "county", "school_id", "score")


def check_candidate_keys(raw: DataFrame) -> DataFrame:
    """Candidate codes with more than one record in a year.

    ``versions`` counts publication times, ``distinct_rows`` distinct records,
    and ``conflict`` tells whether the latest records disagree.  Equal records are
    folded first, so that a single distinct count is left for each candidate.
    """
    fields = [F.col(c) for c in COMPARED_COLUMNS]
    return (
        _by_candidate(raw)
        .groupBy("year", "name", "published_at", *fields)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("year", "name")
        .agg(
            F.sum("copies").alias("records"),
            F.count_distinct("published_at").alias("versions"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max(F.struct(F.col("published_at").alias("ts"), *fields)).alias("hi"),
            F.min(F.struct((-_micros("published_at")).alias("neg_ts"), *fields)).alias("lo"),
        )
        .where(F.col("records") > 1)
        .select("year", F.col("name").alias("candidate_id"), "records", "versions",
                "distinct_rows", state_conflict(COMPARED_COLUMNS).alias("conflict"))
    )


def candidate_lineage(raw: DataFrame) -> DataFrame:
    """Per clean candidate: file and time of the kept record, record and version counts."""
    fields = [F.col(c) for c in COMPARED_COLUMNS]
    return (
        _by_candidate(raw)
        .groupBy("year", "name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("published_at").alias("versions"),
            F.max(F.struct(F.col("published_at").alias("ts"), *fields)).alias("hi"),
            F.min(F.struct((-_micros("published_at")).alias("neg_ts"), *fields)).alias("lo"),
        )
        .where(~state_conflict(COMPARED_COLUMNS))
        .select("year", F.col("name").alias("candidate_id"),
                F.col("hi.source_file").alias("source_file"),
                F.col("hi.ts").alias("published_at"), "records", "versions")
    )


def correction_audit(raw: DataFrame) -> DataFrame:
    """How later records changed scores, per (year, county of the kept record).

    Per candidate with at least two publication times and a kept record, the
    earliest record (left out if the earliest records disagree) is compared
    with the kept one.
    """
    fields = [F.col(c) for c in COMPARED_COLUMNS]
    ts = F.col("published_at")
    per_candidate = (
        _by_candidate(raw)
        .groupBy("year", "name")
        .agg(
            F.max(F.struct(ts.alias("ts"), *fields)).alias("hi"),
            F.min(F.struct((-_micros(ts)).alias("neg_ts"), *fields)).alias("lo"),
            F.min(F.struct(ts.alias("ts"), *fields)).alias("first_lo"),
            F.max(F.struct((-_micros(ts)).alias("neg_ts"), *fields)).alias("first_hi"),
        )
        .where(~state_conflict(COMPARED_COLUMNS))
        .where(F.col("hi.ts") != F.col("first_lo.ts"))
        .where(_fields("first_lo", COMPARED_COLUMNS).eqNullSafe(_fields("first_hi", COMPARED_COLUMNS)))
        .select(
            "year", F.col("hi.county").alias("county"),
            to_score(_unpacked("mev", "hi.")).alias("kept"), to_score(_unpacked("mev", "first_lo.")).alias("earliest"),
        )
    )
    diff = cents_of("kept") - cents_of("earliest")
    return (
        per_candidate.groupBy("year", "county")
        .agg(
            F.count(F.lit(1)).alias("corrected"),
            F.count_if(~F.col("kept").eqNullSafe(F.col("earliest"))).alias("score_changed"),
            F.count_if(F.col("kept") > F.col("earliest")).alias("raised"),
            F.count_if(F.col("kept") < F.col("earliest")).alias("lowered"),
            F.sum(diff).alias("_diff"),
            F.count(diff).alias("_n"),
        )
        .select("year", "county", "corrected", "score_changed", "raised", "lowered",
                (half_up("_diff", "_n").cast("double") / 100).alias("mean_change"))
    )


def _sql_mark(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(4,2))"


def _sql_subject(subject: str, ini: str, fin: str) -> str:
    f, i = _sql_mark(fin), _sql_mark(ini)
    return (f"CASE WHEN coalesce({f} <> 0, false) THEN {f} ELSE {i} END AS {subject},\n"
            f"    CASE WHEN coalesce({f} <> 0, false) THEN {i} END AS initial_{subject}")


# Reference SQL (DuckDB) of the candidate load, as common table expressions
# over the ``candidates`` table: distinct records at the latest publication
# time, kept when exactly one remains.
CLEAN_CANDIDATES_SQL = r"""
latest_time AS (
  SELECT year, name, max(published_at) AS ts
  FROM candidates WHERE name IS NOT NULL GROUP BY year, name
),
latest_records AS (
  SELECT DISTINCT c.year, c.name, c.source_file, c.county, c.schoolCode, c.mev,
         c.ri, c.ra, c.rf, c.mi, c.ma, c.mf, c.lmi, c.lma, c.lmf, l.ts
  FROM candidates c JOIN latest_time l
    ON c.year = l.year AND c.name = l.name AND c.published_at = l.ts
),
kept_records AS (
  SELECT * FROM latest_records QUALIFY count(*) OVER (PARTITION BY year, name) = 1
),
clean_candidates AS (
  SELECT year, name AS candidate_id, county,
    CASE WHEN regexp_full_match(regexp_replace(schoolCode, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(schoolCode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS school_id,
    TRY_CAST(mev AS DECIMAL(4,2)) AS score,
    """ + ",\n    ".join(_sql_subject(s, i, f) for s, i, _a, f in C.SUBJECTS) + """
  FROM kept_records
)"""
