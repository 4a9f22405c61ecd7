"""Cleaning operators: joining outcomes, naming, deduplication, placeholders.

Deduplication is written as a grouped ``max`` over a struct whose leading
fields are the ordering.  Unlike a window, this aggregates partially on the
map side, so a key that holds a large share of all rows (the placeholder
patient) is reduced inside each task before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardstat.functions.text import (
    A1C_COLUMN, bin_midpoint, binary_label, normalize_name, null_sentinels,
)

log = logging.getLogger(__name__)


def attach_targets(features: DataFrame, targets: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Full outer join of features and targets on ``key``; unmatched rows of both sides kept.

    Repeated rows on either side multiply, as in any join.  The output holds
    the feature columns, then the target columns, with one ``key`` column.
    """
    return features.join(targets, on=key, how="full_outer").select(
        key, *[c for c in features.columns if c != key],
        *[c for c in targets.columns if c != key])


def unmatched_summary(features: DataFrame, targets: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Rows of the full outer join by kind: matched pairs, feature rows without a target
    and target rows without features.

    Works from per-key row counts of each side (partial aggregates), so only
    keys and counts are shuffled.
    """
    f = features.groupBy(key).agg(F.count(F.lit(1)).alias("_nf"))
    t = targets.groupBy(key).agg(F.count(F.lit(1)).alias("_nt"))
    both = f.join(t, key, "full_outer")
    nf, nt = F.col("_nf"), F.col("_nt")
    return both.agg(
        F.coalesce(F.sum(F.when(nf.isNotNull() & nt.isNotNull(), nf * nt)), F.lit(0)).alias("matched"),
        F.coalesce(F.sum(F.when(nt.isNull(), nf)), F.lit(0)).alias("features_only"),
        F.coalesce(F.sum(F.when(nf.isNull(), nt)), F.lit(0)).alias("targets_only"),
    ).select(F.inline(F.array(*[F.struct(F.lit(k).alias("side"), F.col(k).cast("bigint").alias("n_rows"))
                                for k in ("matched", "features_only", "targets_only")])))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore column names; unify A1C result aliases.

    Two source columns that end up with the same name raise ``ValueError``.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name.lower() in seen:
            raise ValueError(f"columns {seen[name.lower()]!r} and {raw!r} both normalise to {name!r}")
        seen[name.lower()] = raw
    return df.toDF(*names)


def require_columns(df: DataFrame, required) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise KeyError(f"required column(s) not found: {missing}")


def ensure_columns(df: DataFrame, optional: dict) -> DataFrame:
    """Add each absent optional column as all-null of its type."""
    for name, dtype in optional.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def conform_loaded(df: DataFrame, target: str = "readmitted") -> DataFrame:
    """Normalise names, require the target and make sure the A1C column exists."""
    df = normalize_columns(df)
    require_columns(df, [target])
    return ensure_columns(df, {A1C_COLUMN: StringType()})


def load_encounters(encounters: DataFrame, outcomes: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Encounters with their outcomes attached, names normalised, target required."""
    return conform_loaded(attach_targets(encounters, outcomes, key))


def keep_best(df: DataFrame, by, order: list[Column]) -> DataFrame:
    """One row per ``by`` group: the row whose ``order`` values are greatest.

    ``order`` holds expressions compared left to right, larger first; a null
    ranks below every value.  Remaining ties go to the greatest whole row, so
    the result does not depend on input order or partitioning.  Null keys
    form one group.
    """
    by = [by] if isinstance(by, str) else list(by)
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*keys, F.struct(*df.columns).alias("_row"))).alias("_best")
    return df.groupBy(*by).agg(best).select("_best._row.*")


def newest_first(col: str) -> Column:
    """Ordering term that prefers the latest value; null ranks lowest."""
    return F.col(col)


def lowest_first(col: str) -> Column:
    """Ordering term that prefers the smallest number; null ranks lowest."""
    return -F.col(col)


def latest_version(df: DataFrame, key: str = "encounter_id", version: str = "extracted_at") -> DataFrame:
    """The row with the greatest ``version`` for each ``key``; exact copies count once."""
    return keep_best(df, key, [newest_first(version)])


def first_per_patient(df: DataFrame, patient: str = "patient_nbr", order: str = "encounter_id",
                      version: str = "extracted_at", extra_order=()) -> DataFrame:
    """Each patient's lowest ``order`` row, in its latest ``version``; null patients are one group."""
    terms = [lowest_first(order), newest_first(version)] + [newest_first(c) for c in extra_order]
    return keep_best(df, patient, terms)


def prepare_cohort(loaded: DataFrame, patient: str = "patient_nbr", key: str = "encounter_id",
                   target: str = "readmitted", positive: str = "<30", age: str = "age") -> DataFrame:
    """First encounter per patient with placeholders nulled, numeric age and a 0/1 target.

    Deduplication runs before placeholder replacement, so placeholders never
    decide which row is kept.  Without a patient column every row stays.
    """
    require_columns(loaded, [target])
    order = [c for c in ("extracted_at", "recorded_at", target) if c in loaded.columns]
    if patient in loaded.columns:
        loaded = keep_best(loaded, patient, [lowest_first(key), *map(newest_first, order)])
    else:
        log.warning("no column %s: keeping all encounters instead of each patient's first", patient)
    cleaned = null_sentinels(loaded)
    out = cleaned.withColumn(target, binary_label(F.col(target), positive))
    if age in out.columns:
        out = out.withColumn("age_numeric", bin_midpoint(F.col(age)))
    return out


def cohort_from_feeds(encounters: DataFrame, outcomes: DataFrame, patient: str = "patient_nbr",
                      key: str = "encounter_id", target: str = "readmitted", positive: str = "<30",
                      age: str = "age") -> DataFrame:
    """The same rows as ``prepare_cohort(load_encounters(encounters, outcomes))``, computed cheaper.

    Instead of joining every encounter version with every outcome row and
    then deduplicating, each feed is reduced first: each patient's first
    encounter (latest version) and each encounter's latest outcome are
    partial aggregates, and only those are joined.  Outcomes whose encounter
    is absent carry a null patient, so they compete in the null-patient
    group, found with an anti-join on encounter ids.  Rows that tie on the
    ordering are copies, so the result equals the join-first definition.
    """
    loaded = load_encounters(encounters, outcomes)
    template = loaded.columns
    enc, out = normalize_columns(encounters), normalize_columns(outcomes)
    require_columns(out, [target])
    if patient not in enc.columns:
        return prepare_cohort(loaded, patient, key, target, positive, age)
    first = first_per_patient(enc, patient, key, "extracted_at")
    latest = keep_best(out, key, [F.col("recorded_at"), F.col(target)])
    orphans = latest.join(enc.select(key).distinct(), key, "left_anti")
    rows = (first.join(latest, key, "left")
            .unionByName(orphans, allowMissingColumns=True))
    order = [lowest_first(key), newest_first("extracted_at"), newest_first("recorded_at"), newest_first(target)]
    rows = ensure_columns(rows, {A1C_COLUMN: StringType()}).select(*template)
    resolved = (rows.where(F.col(patient).isNotNull())
                .unionByName(keep_best(rows.where(F.col(patient).isNull()), patient, order)))
    cleaned = null_sentinels(resolved).withColumn(target, binary_label(F.col(target), positive))
    return cleaned.withColumn("age_numeric", bin_midpoint(F.col(age))) if age in template else cleaned


def drop_present(df: DataFrame, cols) -> DataFrame:
    """Drop the listed columns that exist; absent ones are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_present(df: DataFrame, cols) -> DataFrame:
    """Project the listed columns that exist, in the listed order."""
    return df.select(*[c for c in cols if c in df.columns])


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class."""
    return df.where(F.col(label) == F.lit(value))
