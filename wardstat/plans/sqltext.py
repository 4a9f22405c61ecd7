"""Reference-SQL fragments shared by the queries' reference statements.

Each query that has an exact answer carries a reference statement in plain
SQL (DuckDB dialect) over the raw tables, kept beside the query's code.  The
tests run both and compare.  These helpers build the repeated fragments.
"""

from __future__ import annotations

from wardstat.functions.text import normalize_name
from wardstat.spec import ENCOUNTER_COLUMNS

LOADED_TEXT_COLUMNS = (
    "race", "gender", "age", "weight", "payer_code", "medical_specialty",
    "diag_1", "diag_2", "diag_3", "max_glu_serum", "A1Cresult", "metformin",
    "glipizide", "glyburide", "insulin", "change", "diabetesmed", "readmitted",
)


def q(name: str) -> str:
    return f'"{name}"'


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def nulled(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('?', 'None') THEN NULL ELSE {expr} END"


def label(expr: str) -> str:
    return f"CASE WHEN {strip(expr)} = '<30' THEN 1 ELSE 0 END"


def age_midpoint(expr: str) -> str:
    head = f"split_part(regexp_replace({expr}, '^[\\[\\]()]+|[\\[\\]()]+$', '', 'g'), '-', 1)"
    return (f"CASE WHEN regexp_matches({head}, '^\\s*[+-]?[0-9]+\\s*$') "
            f"THEN TRY_CAST({strip(head)} AS INTEGER) + 5 END")


_REST = [c for c in ENCOUNTER_COLUMNS if c != "encounter_id"]

# attach_targets: full outer join of features and outcomes, raw names.
ATTACHED_SQL = (
    "SELECT coalesce(e.encounter_id, r.encounter_id) AS encounter_id, "
    + ", ".join(f"e.{q(c)} AS {q(c)}" for c in _REST)
    + ", r.readmitted, r.recorded_at "
    "FROM encounters e FULL OUTER JOIN readmissions r ON e.encounter_id = r.encounter_id"
)

# load_encounters: the attached rows with normalised column names.
LOADED_SQL = (
    "SELECT coalesce(e.encounter_id, r.encounter_id) AS encounter_id, "
    + ", ".join(f"e.{q(c)} AS {q(normalize_name(c))}" for c in _REST)
    + ", r.readmitted, r.recorded_at "
    "FROM encounters e FULL OUTER JOIN readmissions r ON e.encounter_id = r.encounter_id"
)

LOADED_COLUMNS = ["encounter_id"] + [normalize_name(c) for c in _REST] + ["readmitted", "recorded_at"]


def _cohort_select() -> str:
    cols = []
    for c in LOADED_COLUMNS:
        if c == "readmitted":
            cols.append(f"{label(q(c))} AS readmitted")
        elif c in LOADED_TEXT_COLUMNS:
            cols.append(f"{nulled(q(c))} AS {q(c)}")
        else:
            cols.append(q(c))
    cols.append(f"{age_midpoint(nulled(q('age')))} AS age_numeric")
    return ", ".join(cols)


# prepare_cohort: first encounter per patient, placeholders nulled, numeric age, 0/1 label.
COHORT_SQL = (
    f"WITH loaded AS ({LOADED_SQL}), ranked AS (SELECT *, row_number() OVER ("
    "PARTITION BY patient_nbr ORDER BY encounter_id, extracted_at DESC NULLS LAST, "
    "recorded_at DESC NULLS LAST, readmitted DESC NULLS LAST) AS rn FROM loaded) "
    f"SELECT {_cohort_select()} FROM ranked WHERE rn = 1"
)


def with_cohort(select: str) -> str:
    """A statement over the cohort, given as CTE ``cohort``."""
    return f"WITH cohort AS ({COHORT_SQL}) {select}"
