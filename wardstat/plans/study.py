"""Training, scoring, cross-validation, tuning, evaluation and threshold jobs.

The three models (class-weighted logistic regression on scaled features, a
class-weighted random forest and positive-weighted boosted trees) are fitted
on the training split of the model input, those that a job needs together.
Fitted models are tables, stored under a fingerprint of their inputs and
settings and reused by every later job over the same inputs, so scoring,
importances and evaluation never refit.  Folds and candidates are training
sets of one more such fit.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators import metrics, models, shapley
from wardstat.operators.logistic import LINEAR_SCHEMA
from wardstat.operators.models import MODEL_NAMES, Candidate, Fitted
from wardstat.operators.trees import TREES_SCHEMA
from wardstat.plans.model_input import model_input
from wardstat.plans.profile import profile_cohort
from wardstat.sources import store
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, table_path
from wardstat.spec import FEATURE_COLUMNS, StudySpec

SPEC = StudySpec()
ALL_TRAIN = "all"
#: Tree depths among which tuning chooses.
CANDIDATES = (Candidate("forest", 5), Candidate("forest", 10), Candidate("boosted", 3), Candidate("boosted", 6))


def input_key(spark: SparkSession, data_dir: str, step: str, spec: StudySpec) -> str:
    paths = [table_path(data_dir, ENCOUNTERS), table_path(data_dir, READMISSIONS)]
    settings = {k: v for k, v in dataclasses.asdict(spec).items() if k != "extra"}
    return store.input_fingerprint(spark, paths, {"step": step, "version": 4, **settings})


def split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Rows of the model input's ``train`` or ``test`` split, as one set."""
    return model_input(spark, data_dir).where(F.col("split") == split).withColumn("source", F.lit(ALL_TRAIN))


def fitted_models(spark: SparkSession, data_dir: str, names=MODEL_NAMES, spec: StudySpec = SPEC) -> Fitted:
    """The models ``names`` fitted on the training split: read if stored, the others fitted together and stored."""
    key = input_key(spark, data_dir, "models", spec)
    paths = {name: store.stored_path(spark, "tables", f"model_{name}", key) for name in names}
    missing = [name for name in names if not store.path_exists(spark, f"{paths[name]}/_SUCCESS")]
    if missing:
        found = models.fit(split_rows(spark, data_dir, "train"), [Candidate(name) for name in missing], spec)
        for name in missing:
            table = found.linear if name == "logistic" else found.trees
            store.materialize(spark, f"model_{name}", key, lambda: table.where(F.col("model") == Candidate(name).on(ALL_TRAIN)))

    def stored(schema, *kinds):
        mine = [paths[name] for name in names if name in kinds]
        return spark.read.schema(schema).parquet(*mine) if mine else spark.createDataFrame([], schema)
    return Fitted(stored(TREES_SCHEMA, "forest", "boosted"), stored(LINEAR_SCHEMA, "logistic"))


def fitted_trees(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The trees of the forest or of the boosted model."""
    return fitted_models(spark, data_dir, [name]).trees


def scored_by(fitted: Fitted, rows: DataFrame, candidates, keep) -> DataFrame:
    """Scores of every candidate over ``rows``, one below the other, with its ``model`` and ``max_depth``."""
    out = None
    for one in candidates:
        part = models.score(fitted, rows, one, keep).select(
            F.lit(one.model).alias("model"), F.lit(one.depth).cast("int").alias("max_depth"), *keep, "score")
        out = part if out is None else out.unionByName(part)
    return out


def scored_test(spark: SparkSession, data_dir: str, names=MODEL_NAMES, spec: StudySpec = SPEC) -> DataFrame:
    """Held-out scores of the models ``names``, written once per model and input version."""
    def build(name):
        return scored_by(fitted_models(spark, data_dir, names, spec), split_rows(spark, data_dir, "test"),
                         [Candidate(name)], ["encounter_id", "label"]).drop("max_depth")
    key = input_key(spark, data_dir, "scored_test", spec)
    return reduce(DataFrame.unionByName, [
        store.materialize(spark, f"scored_{name}", key, lambda: build(name)) for name in names])


# ---------------------------------------------------------------- jobs

def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the weighted L2 logistic regression (C = 1)."""
    names = F.array(*[F.lit(name) for name in (*FEATURE_COLUMNS, "intercept")])
    return fitted_models(spark, data_dir, ["logistic"]).linear.orderBy("place").select(names[F.col("place")].alias("term"), "coefficient")


def _model_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scored_test(spark, data_dir, [name]).select("encounter_id", "label", "score")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of the class-weighted random forest."""
    return _model_scores(spark, data_dir, "forest")


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of the positive-weighted boosted trees."""
    return _model_scores(spark, data_dir, "boosted")


def score_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of all three models in one table."""
    return scored_test(spark, data_dir)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the decrease in Gini impurity, averaged over the forest's trees."""
    return models.pairs_frame(spark, models.mean_importances(fitted_trees(spark, data_dir, "forest"), FEATURE_COLUMNS))


def boosted_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the gain of all splits of the boosted model."""
    return models.pairs_frame(spark, models.importances(fitted_trees(spark, data_dir, "boosted"), FEATURE_COLUMNS))


def ranked(importances: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the highest importance, ties by feature name."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importances.withColumn("rank", F.row_number().over(order).cast("int"))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's features ranked by importance."""
    return ranked(forest_importances(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` most important features of the boosted model, with rank."""
    return ranked(boosted_importances(spark, data_dir)).where(F.col("rank") <= k)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every feature adds to the log-odds of each held-out boosted score.

    An encounter's contributions, with the common ``base``, sum to its log-odds.
    """
    leaves = shapley.boosted_leaves(fitted_trees(spark, data_dir, "boosted"))
    return shapley.explain(split_rows(spark, data_dir, "test"), leaves, FEATURE_COLUMNS)


def grouped_auc(scores: DataFrame, *group: str) -> DataFrame:
    """AUC of each model within each value of the ``group`` columns: a few rows, which no longer depend on ``scores``.

    Scores are written once, since an exact AUC passes over them more than once.
    """
    kept, copy = store.written(scores)
    found = metrics.roc_auc(kept.withColumn("model", F.struct("model", *group))).select("model.*", "auc")
    rows = found.collect()
    store.delete(scores.sparkSession, copy)
    return scores.sparkSession.createDataFrame(rows, found.schema)


def fold_scores(spark: SparkSession, data_dir: str, candidates, spec: StudySpec = SPEC) -> DataFrame:
    """AUC of every candidate on each fold, fitted on the other folds' training rows.

    All fits run side by side, each fold's training rows being one training set.
    """
    train = split_rows(spark, data_dir, "train")
    others = F.array_remove(F.array(*[F.lit(str(k)) for k in range(spec.folds)]), F.col("fold").cast("string"))
    fitted = models.fit(train.withColumn("source", F.explode(others)), candidates, spec)
    held = train.withColumn("source", F.col("fold").cast("string"))
    return grouped_auc(scored_by(fitted, held, candidates, ["encounter_id", "label", "fold"]), "max_depth", "fold")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated AUC of each model on the training split (15 refits)."""
    return store.materialize(spark, "cv_scores", input_key(spark, data_dir, "folds", SPEC), lambda: fold_scores(
        spark, data_dir, [Candidate(name) for name in MODEL_NAMES]).select("model", "fold", "auc"))


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC of each tree depth, and the held-out AUC of each model's best one.

    Depths are chosen on folds of the training split alone; ties go to the lower one.
    """
    def build():
        means = (fold_scores(spark, data_dir, CANDIDATES).groupBy("model", "max_depth")
                 .agg(F.avg("auc").alias("mean_auc")))
        order = Window.partitionBy("model").orderBy(F.desc_nulls_last("mean_auc"), "max_depth")  # a few rows
        rows = means.withColumn("best", F.row_number().over(order) == 1).collect()
        best = [Candidate(r["model"], r["max_depth"]) for r in rows if r["best"]]
        fitted = models.fit(split_rows(spark, data_dir, "train"), best)
        held = scored_by(fitted, split_rows(spark, data_dir, "test"), best, ["encounter_id", "label"])
        tested = metrics.roc_auc(held).withColumnRenamed("auc", "test_auc")
        return (spark.createDataFrame(rows, "model string, max_depth int, mean_auc double, best boolean")
                .join(tested.withColumn("best", F.lit(True)), ["model", "best"], "left")
                .select("model", "max_depth", "mean_auc", "best", "test_auc"))
    return store.materialize(spark, "tuning", input_key(spark, data_dir, "tuning", SPEC), build)


def summarize_folds(fold_scores: DataFrame) -> DataFrame:
    """Mean and population deviation of each model's fold AUCs; null AUCs skipped."""
    return fold_scores.groupBy("model").agg(F.avg("auc").alias("mean_auc"),
                                            F.stddev_pop("auc").alias("std_auc"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each model's cross-validated AUC."""
    return summarize_folds(cross_validate(spark, data_dir))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and F1 at score > 0.5, and AUC, of the three fitted models."""
    return metrics.compare_models(scored_test(spark, data_dir)).select("model", "accuracy", "auc", "f1")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold sweep of the boosted model's held-out scores, the best F1 marked.

    The sweep runs on the held-out test scores; with a separate validation
    split the chosen threshold's scores on the test split would be unbiased.
    """
    sweep = metrics.threshold_sweep(scored_test(spark, data_dir, ["boosted"])).cache()
    best = metrics.best_threshold(sweep).select("model", F.col("threshold").alias("_best"))
    return (sweep.join(best, "model")
            .select("threshold", "precision", "recall", "f1", (F.col("threshold") == F.col("_best")).alias("best")))


def _sections(spark: SparkSession, parts) -> DataFrame:
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct("*")).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves, confusion matrices, metric comparison and importances, one long table."""
    s = scored_test(spark, data_dir)
    return _sections(spark, [
        ("roc_curve", metrics.roc_curve(s)),
        ("confusion_matrix", metrics.confusion_counts(s, 0.5)),
        ("compare_models", metrics.compare_models(s)),
        ("forest_importances", rank_features(spark, data_dir)),
        ("boosted_importances", ranked(boosted_importances(spark, data_dir))),
    ])


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study, raw feeds to chosen threshold, as one long table of results.

    Loads and cleans the cohort, profiles it, prepares the model input,
    trains and evaluates three models, cross-validates them and tunes the
    boosted model's threshold.
    """
    parts = [
        ("profile", profile_cohort(spark, data_dir).select("section", "row")),
        ("evaluation", evaluate_models(spark, data_dir)),
    ]
    out = _sections(spark, [
        ("train_models", train_models(spark, data_dir)),
        ("cv_summary", cv_summary(spark, data_dir)),
        ("tune_threshold", tune_threshold(spark, data_dir)),
    ])
    for _, df in parts:
        out = out.unionByName(df)
    return out
