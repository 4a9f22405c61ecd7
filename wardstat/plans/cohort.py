"""Jobs that load, clean and deduplicate the encounter feeds into the study cohort.

Every job is a function of ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as parquet.  The cohort is written once per input version into
the shared work folder and read back by every job downstream of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.text import bin_midpoint, binary_label, normalize_name, null_sentinels as null_text
from wardstat.operators import cleaning
from wardstat.plans import sqltext
from wardstat.spec import ENCOUNTER_COLUMNS, FEATURE_COLUMNS
from wardstat.sources.store import input_fingerprint, materialize, path_exists, stored_path
from wardstat.sources.tables import (
    ENCOUNTERS, READMISSIONS, read_first_available, read_table, table_path,
)

log = logging.getLogger(__name__)

#: The cohort's columns that models and profiles use.
STUDY_COLUMNS = ("encounter_id", "readmitted", *FEATURE_COLUMNS)


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENCOUNTERS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READMISSIONS)


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters joined to outcomes with normalised names (not materialised)."""
    return cleaning.load_encounters(encounters(spark, data_dir), outcomes(spark, data_dir))


def _cohort_version(spark: SparkSession, data_dir: str) -> str:
    paths = [table_path(data_dir, ENCOUNTERS), table_path(data_dir, READMISSIONS)]
    return input_fingerprint(spark, paths, {"step": "cohort", "version": 2})


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort, written once per input version and read back."""
    return materialize(spark, "cohort", _cohort_version(spark, data_dir),
                       lambda: cleaning.cohort_from_feeds(encounters(spark, data_dir), outcomes(spark, data_dir)))


def study_rows(encounters: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``STUDY_COLUMNS`` of the cohort, made from only those columns of the feeds that they need.

    Whole rows travel when each patient's first one is found, so columns that
    nobody reads are left out before, not after.
    """
    needed = {"patient_nbr", "extracted_at", "age", *STUDY_COLUMNS}
    narrow = encounters.select(*[F.col(f"`{c}`") for c in encounters.columns if normalize_name(c) in needed])
    return cleaning.cohort_from_feeds(narrow, outcomes).select(*STUDY_COLUMNS)


def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """``STUDY_COLUMNS`` of the cohort: from the stored cohort if there is one, else written once as a table of their own."""
    version = _cohort_version(spark, data_dir)
    if path_exists(spark, f"{stored_path(spark, 'tables', 'cohort', version)}/_SUCCESS"):
        return cohort(spark, data_dir).select(*STUDY_COLUMNS)
    return materialize(spark, "study_cohort", version,
                       lambda: study_rows(encounters(spark, data_dir), outcomes(spark, data_dir)))


# ---------------------------------------------------------------- jobs

def binarize_readmitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outcome row with its 0/1 label: trimmed value equal to ``<30``."""
    return outcomes(spark, data_dir).select(
        "encounter_id", "recorded_at", "readmitted",
        binary_label(F.col("readmitted")).alias("label"))


BINARIZE_READMITTED_SQL = (
    "SELECT encounter_id, recorded_at, readmitted, "
    f"{sqltext.label('readmitted')} AS label FROM readmissions")


def first_encounter_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's lowest encounter id, in its latest extracted version."""
    return cleaning.first_per_patient(encounters(spark, data_dir))


def _encounter_select() -> str:
    return ", ".join(sqltext.q(c) for c in ENCOUNTER_COLUMNS)


FIRST_ENCOUNTER_PER_PATIENT_SQL = (
    f"SELECT {_encounter_select()} FROM (SELECT *, row_number() OVER (PARTITION BY patient_nbr "
    "ORDER BY encounter_id, extracted_at DESC) AS rn FROM encounters) WHERE rn = 1")

LATEST_ENCOUNTER_VERSION_SQL = (
    f"SELECT DISTINCT {_encounter_select()} FROM (SELECT *, rank() OVER (PARTITION BY encounter_id "
    "ORDER BY extracted_at DESC) AS rk FROM encounters) WHERE rk = 1")


def attach_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and outcomes side by side on encounter_id, unmatched rows of both kept.

    Logs how many joined rows matched, and how many feature and outcome rows
    found no partner.
    """
    enc, out = encounters(spark, data_dir), outcomes(spark, data_dir)
    summary = {r["side"]: r["n_rows"] for r in cleaning.unmatched_summary(enc, out).collect()}
    log.warning("attach_targets rows: %s", summary)
    return cleaning.attach_targets(enc, out)


ATTACH_TARGETS_SQL = sqltext.ATTACHED_SQL


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached rows with normalised names, the target required and A1Cresult ensured."""
    return loaded(spark, data_dir)


LOAD_ENCOUNTERS_SQL = sqltext.LOADED_SQL


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows with '?' and 'None' nulled in every text column."""
    return null_text(loaded(spark, data_dir))


def _null_sentinels_sql() -> str:
    cols = [f"{sqltext.nulled(sqltext.q(c))} AS {sqltext.q(c)}" if c in sqltext.LOADED_TEXT_COLUMNS
            else sqltext.q(c) for c in sqltext.LOADED_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM ({sqltext.LOADED_SQL})"


NULL_SENTINELS_SQL = _null_sentinels_sql()


def age_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric age of each encounter row: its bin's lower bound plus 5."""
    return encounters(spark, data_dir).select(
        "encounter_id", "extracted_at", "age", bin_midpoint(F.col("age")).alias("age_numeric"))


AGE_MIDPOINT_SQL = (
    f"SELECT encounter_id, extracted_at, age, {sqltext.age_midpoint('age')} AS age_numeric "
    "FROM encounters")


def read_first_available_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated encounter table if one was published, else the raw feed."""
    curated = f"{data_dir.rstrip('/')}/encounters_curated.parquet"
    return read_first_available(spark, [curated, table_path(data_dir, ENCOUNTERS)])


READ_FIRST_AVAILABLE_SQL = "SELECT * FROM encounters"


def prepare_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort: one first encounter per patient, cleaned, with a 0/1 label."""
    return cohort(spark, data_dir)


PREPARE_COHORT_SQL = sqltext.COHORT_SQL
