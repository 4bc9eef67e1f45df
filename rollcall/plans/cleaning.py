"""Reference SQL (DuckDB) of the cleaning steps, one query per step.

The Spark code of each step is in :mod:`rollcall.operators`; these statements
restate the same rules in plain SQL over the input tables so tests can compare.
"""

from __future__ import annotations

from rollcall import conventions as C
from rollcall.operators.candidates import CLEAN_CANDIDATES_SQL
from rollcall.operators.entities import ENRICHED_SQL
from rollcall.operators.registry import REGISTRY_SCHOOLS_SQL
from rollcall.operators.schools import SCHOOLS_SQL

_STRIP = r"regexp_replace(school_code, '^\s+|\s+$', '', 'g')"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _mark(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(4,2))"


_ALL = (CLEAN_CANDIDATES_SQL, REGISTRY_SCHOOLS_SQL, SCHOOLS_SQL)

READ_REGISTRY_SQL = _with(REGISTRY_SCHOOLS_SQL) + (
    "SELECT year, line_no, school_id, county, locality, village, environment, name "
    "FROM registry_lines")

NORMALIZE_LOCALITIES_SQL = _with(REGISTRY_SCHOOLS_SQL) + """
SELECT year, line_no,
  CASE WHEN starts_with(locality, 'ŞERBĂNEŞTI') THEN substring(locality, 12) ELSE locality END AS locality,
  CASE WHEN starts_with(locality, 'ŞERBĂNEŞTI') THEN substring(locality, 12) ELSE village END AS village
FROM registry_lines"""

CLASSIFY_SCHOOLS_SQL = _with(REGISTRY_SCHOOLS_SQL) + """
SELECT year, line_no,
  CASE WHEN name ILIKE 'liceul%' OR name ILIKE 'colegiul%' THEN 'liceu' ELSE 'scoala' END AS school_type
FROM registry_lines"""

LOAD_REGISTRY_SQL = _with(REGISTRY_SCHOOLS_SQL) + (
    "SELECT year, school_id, county, locality, village, environment, school_type, name "
    "FROM registry_schools")

QUARANTINE_REGISTRY_SQL = _with(REGISTRY_SCHOOLS_SQL) + f"""
SELECT year, line_no, school_code AS raw_code, 'bad_code' AS reason
FROM registry
WHERE line_no > 4
  AND coalesce(county, locality, village, environment, school_code, name, address) IS NOT NULL
  AND NOT coalesce(regexp_full_match({_STRIP}, '[0-9]+'), false)
UNION ALL
SELECT l.year, l.line_no, r.school_code, 'repeated_code'
FROM registry_lines l JOIN registry r ON l.year = r.year AND l.line_no = r.line_no
QUALIFY row_number() OVER (PARTITION BY l.year, l.school_id ORDER BY l.line_no) > 1
"""

CHECK_SCHOOL_KEYS_SQL = _with(REGISTRY_SCHOOLS_SQL) + """
SELECT year, school_id, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM registry_lines GROUP BY year, school_id HAVING count(*) > 1"""

READ_CANDIDATES_SQL = r"""
SELECT year, source_file, published_at, name AS candidate_id, county,
  CASE WHEN regexp_full_match(regexp_replace(schoolCode, '^\s+|\s+$', '', 'g'), '[0-9]+')
       THEN TRY_CAST(regexp_replace(schoolCode, '^\s+|\s+$', '', 'g') AS BIGINT) END AS school_id,
  """ + ", ".join(f"{_mark(c)} AS {n}" for c, n in [("mev", "score")] + [
    (m, m) for m in ("ri", "ra", "rf", "mi", "ma", "mf", "lmi", "lma", "lmf")]) + """
FROM candidates"""

RESOLVE_APPEALS_SQL = "SELECT year, name AS candidate_id, published_at, " + ", ".join(
    f"CASE WHEN coalesce({_mark(f)} <> 0, false) THEN {_mark(f)} ELSE {_mark(i)} END AS {s}, "
    f"CASE WHEN coalesce({_mark(f)} <> 0, false) THEN {_mark(i)} END AS initial_{s}"
    for s, i, _a, f in C.SUBJECTS) + " FROM candidates"

AUDIT_APPEALS_SQL = (
    "SELECT year, source_file, published_at, name AS candidate_id, "
    + ", ".join(f"{_mark(c)} AS {c}" for c in ("ra", "rf", "ma", "mf", "lma", "lmf"))
    + " FROM candidates WHERE "
    + " OR ".join(f"coalesce({_mark(a)}, 0) <> coalesce({_mark(f)}, 0)"
                  for _s, _i, a, f in C.SUBJECTS))

LOAD_CANDIDATES_SQL = _with(CLEAN_CANDIDATES_SQL) + "SELECT * FROM clean_candidates"

PRESENT_CANDIDATES_SQL = _with(CLEAN_CANDIDATES_SQL) + (
    "SELECT year, candidate_id, county, school_id, score FROM clean_candidates WHERE score > 0")

QUARANTINE_CANDIDATES_SQL = _with(CLEAN_CANDIDATES_SQL) + """
SELECT year, source_file, published_at, name, county, schoolCode, mev, 'no_name' AS reason
FROM candidates WHERE name IS NULL
UNION ALL
SELECT c.year, c.source_file, c.published_at, c.name, c.county, c.schoolCode, c.mev, 'conflict'
FROM candidates c
WHERE c.name IS NOT NULL
  AND (c.year, c.name) IN (SELECT year, name FROM latest_records GROUP BY year, name
                           HAVING count(*) > 1)"""

CHECK_CANDIDATE_KEYS_SQL = _with(CLEAN_CANDIDATES_SQL) + """
SELECT c.year, c.name AS candidate_id, count(*) AS records,
  count(DISTINCT c.published_at) AS versions,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM candidates d
                         WHERE d.year = c.year AND d.name = c.name)) AS distinct_rows,
  (SELECT count(*) > 1 FROM latest_records l WHERE l.year = c.year AND l.name = c.name) AS conflict
FROM candidates c WHERE c.name IS NOT NULL
GROUP BY c.year, c.name HAVING count(*) > 1"""

CANDIDATE_LINEAGE_SQL = _with(CLEAN_CANDIDATES_SQL) + """
SELECT k.year, k.name AS candidate_id, k.source_file, k.ts AS published_at,
  count(*) AS records, count(DISTINCT c.published_at) AS versions
FROM kept_records k JOIN candidates c ON c.year = k.year AND c.name = k.name
GROUP BY k.year, k.name, k.source_file, k.ts"""

CORRECTION_AUDIT_SQL = _with(CLEAN_CANDIDATES_SQL, """
first_time AS (
  SELECT year, name, min(published_at) AS ts FROM candidates WHERE name IS NOT NULL
  GROUP BY year, name
),
first_distinct AS (
  SELECT DISTINCT c.year, c.name, c.source_file, c.county, c.schoolCode, c.mev,
         c.ri, c.ra, c.rf, c.mi, c.ma, c.mf, c.lmi, c.lma, c.lmf, f.ts
  FROM candidates c JOIN first_time f
    ON c.year = f.year AND c.name = f.name AND c.published_at = f.ts
),
first_records AS (
  SELECT * FROM first_distinct QUALIFY count(*) OVER (PARTITION BY year, name) = 1
),
pairs AS (
  SELECT k.year, k.county, TRY_CAST(k.mev AS DECIMAL(4,2)) AS kept,
         TRY_CAST(f.mev AS DECIMAL(4,2)) AS earliest
  FROM kept_records k JOIN first_records f ON k.year = f.year AND k.name = f.name
  WHERE k.ts <> f.ts
)""") + """
SELECT year, county, count(*) AS corrected,
  count(*) FILTER (WHERE kept IS DISTINCT FROM earliest) AS score_changed,
  count(*) FILTER (WHERE kept > earliest) AS raised,
  count(*) FILTER (WHERE kept < earliest) AS lowered,
  CASE WHEN count(kept - earliest) = 0 THEN NULL ELSE
    CAST(sign(sum(CAST((kept - earliest) * 100 AS BIGINT))) *
         ((2 * abs(sum(CAST((kept - earliest) * 100 AS BIGINT))) + count(kept - earliest))
          // (2 * count(kept - earliest))) AS DOUBLE) / 100 END AS mean_change
FROM pairs GROUP BY year, county"""

SCHOOL_ATTENDANCE_SQL = _with(*_ALL) + "SELECT * FROM school_attendance"

REMAP_SCHOOL_CODES_SQL = _with(*_ALL) + (
    "SELECT year, registry_id, school_id FROM remapped_schools")

APPEND_SCHOOLS_SQL = _with(*_ALL) + "SELECT * FROM appended_schools"

ATTACH_ATTENDANCE_SQL = _with(*_ALL) + """
SELECT s.year, s.school_id, a.present, a.absent
FROM appended_schools s LEFT JOIN school_attendance a
  ON s.year = a.year AND s.school_id = a.school_id"""

FIND_ORPHAN_SCHOOLS_SQL = _with(*_ALL) + """
SELECT s.year, s.school_id, s.county, s.name FROM appended_schools s
WHERE NOT EXISTS (SELECT 1 FROM clean_candidates c
                  WHERE c.year = s.year AND c.school_id = s.school_id)"""

PRUNE_ORPHAN_SCHOOLS_SQL = _with(*_ALL) + """
SELECT s.year, s.school_id, s.county, s.locality, s.village, s.environment, s.school_type, s.name
FROM appended_schools s
WHERE EXISTS (SELECT 1 FROM clean_candidates c WHERE c.year = s.year AND c.school_id = s.school_id)"""

INGEST_YEAR_SQL = _with(*_ALL) + "SELECT * FROM schools"

TAG_ENVIRONMENT_SQL = _with(*_ALL) + """
SELECT c.year, c.candidate_id,
  CASE WHEN s.environment = 'RURAL' THEN 'RURAL' ELSE 'URBAN' END AS environment
FROM clean_candidates c LEFT JOIN schools s ON c.year = s.year AND c.school_id = s.school_id"""

ENRICH_CANDIDATES_SQL = _with(*_ALL, ENRICHED_SQL) + "SELECT * FROM enriched"

# Reference SQL (DuckDB) of replacing 2024 in the stored clean table with a reload
# of the 2024 records of county S: the candidate CTEs run once over all records
# for 2023 and once over the filtered records, shadowing ``candidates``.
REPLACE_YEAR_SQL = (
    "SELECT * FROM (WITH " + CLEAN_CANDIDATES_SQL
    + "\nSELECT * FROM clean_candidates WHERE year <> 2024)\nUNION ALL\n"
    + "SELECT * FROM (WITH candidates AS (SELECT * FROM main.candidates "
    + "WHERE year = 2024 AND county = 'S')," + CLEAN_CANDIDATES_SQL
    + "\nSELECT * FROM clean_candidates)")
