"""Incrementally maintained tables: latest encounter versions, first
encounters per patient, and encounters joined with late-arriving outcomes.

Which row of a key to keep follows from the rows' own values, whatever order
they arrive in.  So the streams hold no state: each micro-batch is reduced to
its own best rows and appended to an
:class:`~wardstat.streaming.sinks.UpsertLog`, which picks among batches when
read.  Whole rows are never kept in a state store, and a key holding many rows
(the placeholder patient) is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.cleaning import first_per_patient, keep_best, latest_version
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, table_path
from wardstat.streaming.sinks import UpsertLog, run_available, stream_home, stream_table


def _latest_outcome(rows: DataFrame) -> DataFrame:
    return keep_best(rows, "encounter_id", [F.col("recorded_at"), F.col("readmitted")])


def _kept_current(spark: SparkSession, data_dir: str, feed: str, job: str, keys, pick, max_files_per_batch) -> DataFrame:
    """The rows that ``pick`` keeps of a feed, after taking in all that has arrived since the last call."""
    src = stream_table(spark, data_dir, feed, max_files_per_batch=max_files_per_batch)
    home = stream_home(spark, job, [table_path(data_dir, feed)])
    sink = UpsertLog(f"{home}/table", keys, src.schema, pick=pick)
    run_available(src.writeStream.foreachBatch(sink.write_batch), f"{home}/checkpoint")
    return sink.read(spark)


def latest_encounter_version(spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Upsert the encounter feed into a table of each encounter's latest version.

    A row never replaces one with a later ``extracted_at``; exact copies
    change nothing; a restart resumes from the checkpoint.
    """
    return _kept_current(spark, data_dir, ENCOUNTERS, "encounter_versions", "encounter_id", latest_version,
                         max_files_per_batch)


def stream_cohort_first_encounters(spark: SparkSession, data_dir: str,
                                   max_files_per_batch: int | None = None) -> DataFrame:
    """Each patient's first encounter (lowest id, latest version), kept current as rows arrive."""
    return _kept_current(spark, data_dir, ENCOUNTERS, "first_encounters", "patient_nbr", first_per_patient,
                         max_files_per_batch)


def stream_attach_outcomes(spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Each encounter's latest version with its latest outcome, whichever stream delivers first.

    Each feed has its own table, joined when read: an outcome that arrives
    before its encounter, or long after, still attaches, and nothing is dropped
    as late.  Outcomes whose encounter never arrives are not output.
    """
    outcomes = _kept_current(spark, data_dir, READMISSIONS, "latest_outcomes", "encounter_id", _latest_outcome,
                             max_files_per_batch)
    return latest_encounter_version(spark, data_dir, max_files_per_batch).join(
        outcomes.select("encounter_id", "readmitted", "recorded_at"), "encounter_id", "left")


# Final tables after all rows arrived, as reference SQL over the whole feeds.
_LATEST_OUTCOME_SQL = (
    "SELECT encounter_id, readmitted, recorded_at FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id "
    "ORDER BY recorded_at DESC NULLS LAST, readmitted DESC NULLS LAST) AS rn FROM readmissions) WHERE rn = 1")

STREAM_ATTACH_OUTCOMES_SQL = (
    "WITH e AS (SELECT DISTINCT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY encounter_id "
    "ORDER BY extracted_at DESC) AS rk FROM encounters) WHERE rk = 1), "
    f"o AS ({_LATEST_OUTCOME_SQL}) "
    "SELECT e.*, o.readmitted, o.recorded_at FROM e LEFT JOIN o ON e.encounter_id = o.encounter_id")
