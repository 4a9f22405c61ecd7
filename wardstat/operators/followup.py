"""What happens after discharge: next admissions, changes of medication, and who to call.

Both work on narrow rows; a patient id shared by unregistered patients is left
out before rows are grouped by patient, so no task gets all of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.text import strip_space
from wardstat.operators.running import running_sums

READMISSION_DAYS = 30
#: What an encounter may say of a drug: not prescribed, dose kept, raised or lowered.
STATUSES = ("No", "Steady", "Up", "Down")


def discharged_at():
    """Admission time plus the stay in days of 24 hours; null when the stay is null."""
    return F.col("admitted_at") + F.make_dt_interval(F.col("time_in_hospital"))


def next_admissions(stays: DataFrame) -> DataFrame:
    """``(encounter_id, next_encounter_id, next_admitted_at)`` of each stay with a discharge time.

    ``stays`` holds one row per encounter with ``patient_nbr``, ``encounter_id``,
    ``admitted_at`` and ``discharged_at``.  The next admission is the patient's
    other encounter admitted first at or after the discharge, ties to the lowest
    id; both columns are null without one.

    Admissions and discharges form one timeline per patient, read from its end:
    the last admission passed before a discharge is the next one in time.
    """
    moments = stays.select("patient_nbr", "encounter_id", F.inline(F.array(
        F.struct(F.lit(True).alias("_in"), F.col("admitted_at").alias("_at")),
        F.struct(F.lit(False).alias("_in"), F.col("discharged_at").alias("_at"))))).where("_at IS NOT NULL")
    backwards = [F.desc("_at"), F.desc("_in"), F.desc("encounter_id")]
    admission = F.when(F.col("_in"), F.struct("encounter_id", F.col("_at").alias("at")))
    # The admission after this one stands in for it where a stay would follow itself.
    later = F.last(admission, ignorenulls=True).over(
        Window.partitionBy("patient_nbr").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1))
    passed = F.last(F.when(F.col("_in"), F.struct("encounter_id", F.col("_at").alias("at"), "_later")),
                    ignorenulls=True).over(
        Window.partitionBy("patient_nbr").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, 0))
    found = moments.withColumn("_later", later).withColumn("_next", passed).where(~F.col("_in"))
    itself = F.col("_next.encounter_id") == F.col("encounter_id")
    return found.select(
        "encounter_id",
        F.when(itself, F.col("_next._later.encounter_id")).otherwise(F.col("_next.encounter_id"))
        .alias("next_encounter_id"),
        F.when(itself, F.col("_next._later.at")).otherwise(F.col("_next.at")).alias("next_admitted_at"))


def readmission_outcome(days: int = READMISSION_DAYS):
    """``<30``, ``>30`` or ``NO`` from ``discharged_at`` and ``next_admitted_at``."""
    limit = F.col("discharged_at") + F.make_dt_interval(F.lit(days))
    return (F.when(F.col("next_admitted_at").isNull(), "NO")
            .when(F.col("next_admitted_at") <= limit, f"<{days}").otherwise(f">{days}"))


def recall_thresholds(scored: DataFrame, percent: int = 70, by: str = "model") -> DataFrame:
    """Per model, the highest score that at least ``percent`` % of the positives reach.

    Models without a positive row get no row.
    """
    counts = scored.where("label = 1").groupBy(by, "score").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(counts.groupBy(by).agg(F.sum("n").alias("_all")))  # one row per model
    reached = F.col("_all") - F.col("cum_n") + F.col("n")
    return (running_sums(counts, by, "score", ["n"]).join(total, by)
            .where(reached * 100 >= F.col("_all") * percent)
            .groupBy(by).agg(F.max("score").alias("threshold")))


def medication_changes(stays: DataFrame, drugs, is_person: Column) -> DataFrame:
    """A row for each drug that a stay started, stopped or changed in dose.

    ``stays`` holds one row per encounter with ``patient_nbr``, ``admitted_at``
    and a status column per drug.  Adds ``drug``, ``before`` (the status at the
    patient's latest earlier stay that states one), ``now`` and ``action``.
    Where ``is_person`` does not hold, the patient number tells nobody apart:
    such stays have no earlier ones, and each is a group of its own.
    """
    person = F.coalesce(is_person, F.lit(False))
    earlier = (Window.partitionBy(F.when(person, F.col("patient_nbr")), F.when(~person, F.col("encounter_id")))
               .orderBy("admitted_at", "encounter_id").rowsBetween(Window.unboundedPreceding, -1))
    status = {d: strip_space(F.col(d)) for d in drugs}
    stated = stays.withColumns({d: F.when(s.isin(*STATUSES), s) for d, s in status.items()})
    both = stated.withColumn("_drugs", F.array(*[
        F.struct(F.lit(d).alias("drug"), F.last(d, ignorenulls=True).over(earlier).alias("before"), F.col(d).alias("now"))
        for d in drugs]))
    before, now = F.col("before"), F.col("now")
    action = (F.when((before == "No") & (now != "No"), "started").when((before != "No") & (now == "No"), "stopped")
              .when(now == "Up", "raised").when(now == "Down", "lowered"))
    return both.select("*", F.inline("_drugs")).drop("_drugs", *drugs).withColumn("action", action).where("action IS NOT NULL")


def event_free_survival(followed: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per ``by`` group, for each day on which an event falls.

    ``followed`` has ``day``, the last day on which a row was seen, and
    ``event``, whether the event ended it.  Rows are reduced to one count per
    group and day before anything is ordered.
    """
    days = followed.groupBy(by, "day").agg(F.count(F.lit(1)).alias("_n"), F.count_if("event").alias("n_readmitted"))
    later = Window.partitionBy(by).orderBy(F.desc("day"))
    so_far = Window.partitionBy(by).orderBy("day")
    stay = 1 - F.col("n_readmitted") / F.col("at_risk")
    return (days.withColumn("at_risk", F.sum("_n").over(later)).where("n_readmitted > 0").withColumn("_stay", stay)
            # A logarithm cannot carry the day on which the last row has its event.
            .withColumn("survival", F.when(F.min("_stay").over(so_far) > 0, F.exp(F.sum(F.ln("_stay")).over(so_far)))
                        .otherwise(F.lit(0.0)))
            .select(by, "day", "at_risk", "n_readmitted", "survival"))


def site_ratios(cohort: DataFrame, strata=("age_numeric", "number_inpatient")) -> DataFrame:
    """Observed against expected readmissions of each ``site``.

    What is expected of a row is the readmission rate of its stratum over all
    sites, so a site is compared with how its own mix of patients does elsewhere.
    """
    counts = cohort.groupBy("site", *strata).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("readmitted") == 1).alias("observed"))
    stratum = Window.partitionBy(*strata)  # one row per site
    rate = F.sum("observed").over(stratum) / F.sum("n").over(stratum)
    sites = (counts.withColumn("_expected", F.col("n") * rate).groupBy("site")
             .agg(F.sum("n").alias("n"), F.sum("observed").alias("observed"), F.sum("_expected").alias("expected")))
    everywhere = Window.partitionBy(F.lit(0))  # one row per site
    overall = F.sum("observed").over(everywhere) / F.sum("n").over(everywhere)
    return (sites.withColumn("ratio", F.try_divide("observed", "expected"))
            .withColumn("adjusted_rate", F.col("ratio") * overall))
