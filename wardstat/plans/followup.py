"""Jobs on what follows a discharge: outcomes derived from later admissions, time
out of hospital, changed medication, and the list of patients to call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.text import strip_space
from wardstat.operators import followup
from wardstat.operators.cleaning import keep_best, latest_version
from wardstat.plans import sqltext
from wardstat.plans.cohort import study_cohort
from wardstat.plans.scores import SCORED_SQL, latest_scores, scored
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, RISK_SCORES, read_table

# The patient number that all unregistered patients share.
UNREGISTERED = 900000009
WORKLIST_MODEL = "boost_v3"
CALL_HOURS = 48
DRUGS = ("metformin", "glipizide", "glyburide", "insulin")


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's latest version with its discharge time."""
    rows = read_table(spark, data_dir, ENCOUNTERS).select(
        "encounter_id", "patient_nbr", "admitted_at", "time_in_hospital", "extracted_at")
    return latest_version(rows).select("encounter_id", "patient_nbr", "admitted_at",
                                       followup.discharged_at().alias("discharged_at"))


def _is_person():
    return F.col("patient_nbr").isNotNull() & (F.col("patient_nbr") != UNREGISTERED)


def _followed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay with the patient's next admission and the ``derived`` outcome, null where it cannot be known."""
    stays = _stays(spark, data_dir)
    return (stays.join(followup.next_admissions(stays.where(_is_person())), "encounter_id", "left")
            .withColumn("derived", F.when(_is_person() & F.col("discharged_at").isNotNull(), followup.readmission_outcome())))


def derive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each encounter's outcome by the patient's next admission, beside the recorded one.

    Fills gaps in the outcome feed and shows labels that the admissions
    contradict.  Unregistered patients share one number, so theirs stay null.
    """
    latest = keep_best(read_table(spark, data_dir, READMISSIONS).select("encounter_id", "recorded_at", "readmitted"),
                       "encounter_id", [F.col("recorded_at"), F.col("readmitted")])
    recorded = latest.select("encounter_id", F.upper(strip_space(F.col("readmitted"))).alias("recorded"))
    return (_followed_stays(spark, data_dir).join(recorded, "encounter_id", "left")
            .select("encounter_id", "patient_nbr", "discharged_at", "next_encounter_id", "derived", "recorded"))


_STAYS_SQL = (
    "stays AS (SELECT encounter_id, patient_nbr, admitted_at, "
    "admitted_at + to_days(time_in_hospital) AS discharged_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY encounter_id ORDER BY extracted_at DESC) AS rn FROM encounters) WHERE rn = 1)")

DERIVE_OUTCOMES_SQL = f"""
WITH {_STAYS_SQL},
known AS (SELECT * FROM stays WHERE patient_nbr <> {UNREGISTERED}),
pairs AS (SELECT a.encounter_id, b.encounter_id AS next_encounter_id, b.admitted_at AS next_at,
          row_number() OVER (PARTITION BY a.encounter_id ORDER BY b.admitted_at, b.encounter_id) AS rn
          FROM known a JOIN known b ON a.patient_nbr = b.patient_nbr AND a.encounter_id <> b.encounter_id
          AND b.admitted_at >= a.discharged_at),
o AS (SELECT encounter_id, upper({sqltext.strip('readmitted')}) AS recorded, row_number() OVER (
      PARTITION BY encounter_id ORDER BY recorded_at DESC NULLS LAST, readmitted DESC NULLS LAST) AS rn
      FROM readmissions)
SELECT s.encounter_id, s.patient_nbr, s.discharged_at, p.next_encounter_id,
       CASE WHEN s.discharged_at IS NULL OR s.patient_nbr IS NULL OR s.patient_nbr = {UNREGISTERED} THEN NULL
            WHEN p.next_at IS NULL THEN 'NO'
            WHEN p.next_at <= s.discharged_at + to_days(30) THEN '<30' ELSE '>30' END AS derived,
       o.recorded
FROM stays s LEFT JOIN pairs p ON p.encounter_id = s.encounter_id AND p.rn = 1
LEFT JOIN o ON o.encounter_id = s.encounter_id AND o.rn = 1"""


def followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharged patients to call: no outcome yet, and a score that catches 70% of readmissions.

    The threshold comes from the same model's scores of encounters whose outcome is known.
    """
    known = scored(spark, data_dir).where(F.col("model") == WORKLIST_MODEL)
    threshold = F.broadcast(followup.recall_thresholds(known))  # one row per model
    scores = latest_scores(read_table(spark, data_dir, RISK_SCORES).where(F.col("model") == WORKLIST_MODEL))
    waiting = (scores.join(threshold, "model").where(F.col("score") >= F.col("threshold"))
               .join(read_table(spark, data_dir, READMISSIONS).select("encounter_id"), "encounter_id", "left_anti"))
    return (waiting.join(_stays(spark, data_dir), "encounter_id", "left")
            .select("encounter_id", "patient_nbr", "score", "threshold", "discharged_at",
                    (F.col("discharged_at") + F.make_dt_interval(hours=F.lit(CALL_HOURS))).alias("call_by")))


FOLLOWUP_WORKLIST_SQL = f"""
WITH scored AS ({SCORED_SQL}), {_STAYS_SQL},
pos AS (SELECT score, count(*) OVER (ORDER BY score DESC) AS reached, count(*) OVER () AS n
        FROM scored WHERE model = '{WORKLIST_MODEL}' AND label = 1),
t AS (SELECT max(score) AS threshold FROM pos WHERE reached * 100 >= 70 * n),
latest AS (SELECT encounter_id, score FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id
           ORDER BY scored_at DESC, score_id DESC) AS rn FROM risk_scores WHERE model = '{WORKLIST_MODEL}')
           WHERE rn = 1 AND score IS NOT NULL)
SELECT l.encounter_id, s.patient_nbr, l.score, t.threshold, s.discharged_at,
       s.discharged_at + to_hours({CALL_HOURS}) AS call_by
FROM latest l JOIN t ON l.score >= t.threshold LEFT JOIN stays s ON s.encounter_id = l.encounter_id
WHERE NOT EXISTS (SELECT 1 FROM readmissions r WHERE r.encounter_id = l.encounter_id)"""


def reconcile_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes drugs that each stay started, stopped or changed in dose, and by when to call about them."""
    rows = read_table(spark, data_dir, ENCOUNTERS).select(
        "encounter_id", "patient_nbr", "admitted_at", "time_in_hospital", "extracted_at", *DRUGS)
    call_by = followup.discharged_at() + F.make_dt_interval(hours=F.lit(CALL_HOURS))
    return (followup.medication_changes(latest_version(rows), DRUGS, _is_person())
            .select("encounter_id", "patient_nbr", "drug", "before", "now", "action", call_by.alias("call_by")))


_DRUG_ROWS_SQL = " UNION ALL ".join(
    f"SELECT encounter_id, patient_nbr, admitted_at, time_in_hospital, '{d}' AS drug, CASE WHEN {sqltext.strip(d)} IN "
    f"{followup.STATUSES} THEN {sqltext.strip(d)} END AS now FROM latest" for d in DRUGS)

RECONCILE_MEDICATIONS_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at DESC) AS rn
                FROM encounters) WHERE rn = 1),
d AS ({_DRUG_ROWS_SQL}),
b AS (SELECT d.*, CASE WHEN patient_nbr <> {UNREGISTERED} THEN last_value(now IGNORE NULLS) OVER (
      PARTITION BY drug, patient_nbr ORDER BY admitted_at, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      END AS before FROM d),
a AS (SELECT *, CASE WHEN before = 'No' AND now <> 'No' THEN 'started' WHEN before <> 'No' AND now = 'No' THEN 'stopped'
      WHEN now = 'Up' THEN 'raised' WHEN now = 'Down' THEN 'lowered' END AS action FROM b)
SELECT encounter_id, patient_nbr, drug, before, now, action,
       admitted_at + to_days(time_in_hospital) + to_hours({CALL_HOURS}) AS call_by FROM a WHERE action IS NOT NULL"""


def readmission_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients still out of hospital by day after their first stay, per insulin status.

    A patient not readmitted so far counts as at risk until the last admission
    on record, instead of as never readmitted.
    """
    end = read_table(spark, data_dir, ENCOUNTERS).agg(F.max("admitted_at")).first()[0]
    stays = _followed_stays(spark, data_dir).where("derived IS NOT NULL").select(
        "encounter_id", "discharged_at", F.col("next_admitted_at").isNotNull().alias("event"),
        F.coalesce("next_admitted_at", F.lit(end).cast("timestamp_ntz")).alias("_until"))
    hours = F.timestamp_diff("HOUR", F.col("discharged_at"), F.col("_until"))
    followed = (study_cohort(spark, data_dir).select("encounter_id", "insulin").join(stays, "encounter_id")
                .where("_until >= discharged_at").withColumn("day", F.floor(hours / 24).cast("int")))
    return followup.event_free_survival(followed, "insulin")


READMISSION_FREE_SURVIVAL_SQL = sqltext.with_cohort(f"""
, o AS ({DERIVE_OUTCOMES_SQL}), v AS (SELECT encounter_id, arg_max(admitted_at, extracted_at) AS admitted_at
  FROM encounters GROUP BY encounter_id),
f AS (SELECT c.insulin, o.next_encounter_id IS NOT NULL AS event, o.discharged_at,
      CASE WHEN o.next_encounter_id IS NULL THEN (SELECT max(admitted_at) FROM encounters) ELSE v.admitted_at END AS until
      FROM cohort c JOIN o USING (encounter_id) LEFT JOIN v ON v.encounter_id = o.next_encounter_id
      WHERE o.derived IS NOT NULL),
g AS (SELECT insulin, event, CAST(floor(epoch(until - discharged_at) / 86400) AS INTEGER) AS day FROM f
      WHERE until >= discharged_at),
d AS (SELECT insulin, day, count(*) AS n, count_if(event) AS n_readmitted FROM g GROUP BY insulin, day),
r AS (SELECT *, sum(n) OVER (PARTITION BY insulin ORDER BY day DESC) AS at_risk FROM d)
SELECT insulin, day, CAST(at_risk AS BIGINT) AS at_risk, n_readmitted,
       product(1 - n_readmitted / at_risk) OVER (PARTITION BY insulin ORDER BY day) AS survival
FROM r WHERE n_readmitted > 0""")
