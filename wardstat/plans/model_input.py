"""Jobs that turn the cohort into the model input table.

Modes and codes are fitted on the whole cohort before the split, the
split and folds are seeded hash ranks, and scaling statistics and class
weights come from training rows only.  The model input is written once per
input version; the fitted modes and codes are written beside it so that
later scoring applies exactly the same encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators import features as feat
from wardstat.operators.balance import synthetic_rows
from wardstat.operators.sampling import stratified_folds as folds_of, stratified_split as split_of
from wardstat.plans import sqltext
from wardstat.plans.cohort import study_cohort
from wardstat.plans.profile import POSITIVE_RATE_SQL, modes_sql
from wardstat.sources.store import input_fingerprint, materialize
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, table_path
from wardstat.spec import CATEGORICAL_FEATURES, FEATURE_COLUMNS, StudySpec

SPEC = StudySpec()


def _fingerprint(spark: SparkSession, data_dir: str, step: str) -> str:
    paths = [table_path(data_dir, ENCOUNTERS), table_path(data_dir, READMISSIONS)]
    return input_fingerprint(spark, paths, {"step": step, "version": 1, "seed": SPEC.seed})


def modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted modes of the categorical features over the cohort (stored)."""
    return materialize(spark, "modes", _fingerprint(spark, data_dir, "modes"),
                       lambda: feat.fit_modes(study_cohort(spark, data_dir), CATEGORICAL_FEATURES))


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_modes(study_cohort(spark, data_dir), modes(spark, data_dir))


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted codes of the imputed categorical features (stored)."""
    return materialize(spark, "codes", _fingerprint(spark, data_dir, "codes"),
                       lambda: feat.fit_codes(imputed(spark, data_dir), CATEGORICAL_FEATURES))


def assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and feature array per cohort row (stored: the split, folds, weights and
    scaling each make a pass over it, and the encoding joins should run once)."""
    def build():
        encoded = feat.encode(imputed(spark, data_dir), codes(spark, data_dir), CATEGORICAL_FEATURES)
        return feat.assemble(encoded, FEATURE_COLUMNS).select(
            "encounter_id", F.col("readmitted").alias("label"), "features")
    return materialize(spark, "assembled", _fingerprint(spark, data_dir, "assembled"), build)


def build_model_input(spark: SparkSession, data_dir: str, spec: StudySpec = SPEC) -> DataFrame:
    rows = split_of(assembled(spark, data_dir), "label", "encounter_id", spec.test_fraction, spec.seed)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    with_folds = folds_of(train, "label", "encounter_id", spec.folds, spec.seed).unionByName(test)
    weights = {r["label"]: r["weight"] for r in feat.balanced_weights(train, "label").collect()}
    weight = F.lit(None).cast("double")
    for c, w in weights.items():
        weight = F.when((F.col("split") == "train") & (F.col("label") == c), F.lit(w)).otherwise(weight)
    means, devs = feat.fit_scaler(train, "features", len(FEATURE_COLUMNS))
    out = feat.scale(with_folds.withColumn("weight", weight), means, devs)
    return out.select("encounter_id", "label", "features", "features_scaled", "split", "fold", "weight")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input table, written once per input version and read back."""
    return materialize(spark, "model_input", _fingerprint(spark, data_dir, "model_input"),
                       lambda: build_model_input(spark, data_dir))


# ---------------------------------------------------------------- jobs

def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical cohort features with nulls filled by each column's mode."""
    return imputed(spark, data_dir).select("encounter_id", *CATEGORICAL_FEATURES)


_IMPUTED_SELECT = ", ".join(
    f"coalesce({sqltext.q(c)}, (SELECT mode FROM modes WHERE column_name = '{c}')) AS {sqltext.q(c)}"
    for c in CATEGORICAL_FEATURES)

IMPUTED_SQL_CTES = (f", {modes_sql()}, imputed AS (SELECT encounter_id, readmitted, "
                    + ", ".join(sqltext.q(c) for c in FEATURE_COLUMNS if c not in CATEGORICAL_FEATURES)
                    + f", {_IMPUTED_SELECT} FROM cohort)")

IMPUTE_MODES_SQL = sqltext.with_cohort(
    IMPUTED_SQL_CTES + " SELECT encounter_id, " + ", ".join(sqltext.q(c) for c in CATEGORICAL_FEATURES)
    + " FROM imputed")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..k-1 of each categorical feature's imputed values, in code-point order."""
    return codes(spark, data_dir)


CODES_SQL_CTES = IMPUTED_SQL_CTES + ", codes AS (SELECT column_name, value, CAST(row_number() OVER " \
    "(PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT * FROM (" + \
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, {sqltext.q(c)} AS value FROM imputed"
                       for c in CATEGORICAL_FEATURES) + ") WHERE value IS NOT NULL))"

LABEL_ENCODE_SQL = sqltext.with_cohort(CODES_SQL_CTES + " SELECT column_name, value, code FROM codes")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort row's label and ordered 16-value feature array."""
    return assembled(spark, data_dir)


def _assemble_sql() -> str:
    joins = " ".join(f"LEFT JOIN codes c_{c} ON c_{c}.column_name = '{c}' AND c_{c}.value = i.{sqltext.q(c)}"
                     for c in CATEGORICAL_FEATURES)
    elems = ", ".join(f"CAST(c_{c}.code AS DOUBLE)" if c in CATEGORICAL_FEATURES
                      else f"CAST(i.{sqltext.q(c)} AS DOUBLE)" for c in FEATURE_COLUMNS)
    return sqltext.with_cohort(CODES_SQL_CTES + f" SELECT i.encounter_id, i.readmitted AS label, "
                               f"[{elems}] AS features FROM imputed i {joins}")


ASSEMBLE_FEATURES_SQL = _assemble_sql()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort row's split, 'train' or 'test', exact 80/20 per class, seed 42."""
    return model_input(spark, data_dir).select("encounter_id", F.col("label").alias("readmitted"), "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays z-scored with training-split means and population deviations."""
    return model_input(spark, data_dir).select("encounter_id", "split", "features_scaled")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input(spark, data_dir).where(F.col("split") == "train").select(
        F.col("label").alias("readmitted"), "encounter_id", "fold")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights over training rows: all train rows over twice the class's rows."""
    return feat.balanced_weights(_train(spark, data_dir), "readmitted")


def _split_counts_sql() -> str:
    body = POSITIVE_RATE_SQL[POSITIVE_RATE_SQL.index(", c AS"):POSITIVE_RATE_SQL.index(" SELECT 'all'")]
    return sqltext.with_cohort(body)


BALANCED_WEIGHTS_SQL = (
    _split_counts_sql() + ", tr AS (SELECT y AS readmitted, nc - nt AS n FROM q WHERE nc - nt > 0) "
    "SELECT readmitted, CAST(n AS BIGINT) AS n, (SELECT sum(n) FROM tr) / (2.0 * n) AS weight FROM tr")


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of negative to positive training rows."""
    return feat.positive_weight(_train(spark, data_dir), "readmitted")


POSITIVE_WEIGHT_SQL = (
    _split_counts_sql() + " SELECT CAST(coalesce(sum(nc - nt) FILTER (WHERE y = 0), 0) AS BIGINT) AS n_negative, "
    "CAST(coalesce(sum(nc - nt) FILTER (WHERE y = 1), 0) AS BIGINT) AS n_positive, "
    "coalesce(sum(nc - nt) FILTER (WHERE y = 0), 0) / nullif(coalesce(sum(nc - nt) FILTER (WHERE y = 1), 0), 0) "
    "AS ratio FROM q")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the training rows, seed 42, drawn apart from the split."""
    return _train(spark, data_dir).select("encounter_id", "readmitted", "fold")


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input: label, features, scaled features, split, fold and weight per cohort row."""
    return model_input(spark, data_dir)


def balanced_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows without null features, and synthetic readmitted ones that balance them (stored as one table)."""
    def build():
        train = (model_input(spark, data_dir).where((F.col("split") == "train") & ~F.exists("features", F.isnull))
                 .select("encounter_id", "label", "features_scaled"))
        made = synthetic_rows(train, seed=SPEC.seed).withColumn("label", F.lit(1))
        return train.withColumnRenamed("features_scaled", "features").unionByName(made, allowMissingColumns=True)
    return materialize(spark, "balanced_training", _fingerprint(spark, data_dir, "balanced_training"), build)


def smote_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic readmitted rows of the balanced training table, with the two patients each lies between."""
    return (balanced_training(spark, data_dir).where("synthetic_id IS NOT NULL")
            .select("synthetic_id", "base_id", "neighbour_id", "gap", "features"))
