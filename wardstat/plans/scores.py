"""Evaluation jobs over the deployed models' score log.

The scored table keeps, per (model, encounter), the latest score event
(ties to the highest score id) if its score is not null, labelled with the
encounter's latest outcome (a null recording time counts as earliest).
Encounters without outcomes are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.text import binary_label, strip_space
from wardstat.operators import metrics
from wardstat.operators.cleaning import keep_best, latest_version
from wardstat.plans import sqltext
from wardstat.sources.store import input_fingerprint, materialize
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, RISK_SCORES, read_table, table_path
from wardstat.spec import THRESHOLD_GRID


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each encounter's latest outcome as a 0/1 ``label``."""
    latest = keep_best(outcomes.select("encounter_id", "recorded_at", "readmitted"), "encounter_id",
                       [F.col("recorded_at"), F.col("readmitted")])
    return latest.select("encounter_id", binary_label(F.col("readmitted")).alias("label"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each (model, encounter)'s latest score event, dropped when its score is null."""
    latest = keep_best(scores.select("model", "encounter_id", "scored_at", "score_id", "score"),
                       ["model", "encounter_id"], [F.col("scored_at"), F.col("score_id")])
    return latest.where(F.col("score").isNotNull())


def scored_log(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(model, encounter_id, label, score, scored_at)`` of labelled latest scores."""
    return (latest_scores(scores).join(latest_outcomes(outcomes), "encounter_id")
            .select("model", "encounter_id", "label", "score", "scored_at"))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled latest scores, written once per input version and read back.

    Every metric below makes one or more passes over this table; storing it
    keeps those passes from redoing the two deduplications and the join.
    """
    paths = [table_path(data_dir, RISK_SCORES), table_path(data_dir, READMISSIONS)]
    fp = input_fingerprint(spark, paths, {"step": "scored_log", "version": 1})
    return materialize(spark, "scored_log", fp, lambda: scored_log(
        read_table(spark, data_dir, RISK_SCORES), read_table(spark, data_dir, READMISSIONS)))


SCORED_SQL = (
    "WITH s AS (SELECT model, encounter_id, score, row_number() OVER (PARTITION BY model, encounter_id "
    "ORDER BY scored_at DESC, score_id DESC) AS rn FROM risk_scores), "
    "o AS (SELECT encounter_id, readmitted, row_number() OVER (PARTITION BY encounter_id "
    "ORDER BY recorded_at DESC NULLS LAST, readmitted DESC NULLS LAST) AS rn FROM readmissions) "
    f"SELECT s.model, s.encounter_id, {sqltext.label('o.readmitted')} AS label, s.score "
    "FROM s JOIN o ON s.encounter_id = o.encounter_id AND o.rn = 1 WHERE s.rn = 1 AND s.score IS NOT NULL"
)


def with_scored(select: str) -> str:
    return f"WITH scored AS ({SCORED_SQL}) {select}"


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default decision of each logged score: 1 when the score is above 0.5."""
    return metrics.decisions(scored(spark, data_dir).drop("scored_at"), 0.5, inclusive=False)


PREDICT_LABEL_SQL = with_scored(
    "SELECT model, encounter_id, label, score, CAST(score > 0.5 AS INTEGER) AS decision FROM scored")


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.30) -> DataFrame:
    """Decision at a chosen threshold; a score equal to it counts as positive."""
    return metrics.decisions(scored(spark, data_dir).drop("scored_at"), threshold, inclusive=True)


APPLY_THRESHOLD_SQL = with_scored(
    "SELECT model, encounter_id, label, score, CAST(score >= 0.30 AS INTEGER) AS decision FROM scored")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN, TP per model at score > 0.5."""
    return metrics.confusion_counts(scored(spark, data_dir), 0.5).select("model", "tn", "fp", "fn", "tp")


_CONFUSION = ("count(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS tn, "
              "count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp, "
              "count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn, "
              "count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp")

CONFUSION_MATRIX_SQL = with_scored(f"SELECT model, {_CONFUSION} FROM scored GROUP BY model")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model at score > 0.5."""
    return metrics.accuracy(scored(spark, data_dir))


ACCURACY_SQL = with_scored(
    f", c AS (SELECT model, {_CONFUSION} FROM scored GROUP BY model) "
    "SELECT model, tn + fp + fn + tp AS n, (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM c")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per model at score > 0.5; 0 without predicted positives."""
    return metrics.precision(scored(spark, data_dir))


PRECISION_SQL = with_scored(
    f", c AS (SELECT model, {_CONFUSION} FROM scored GROUP BY model) "
    "SELECT model, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision FROM c")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per model at score > 0.5; 0 without positives."""
    return metrics.recall(scored(spark, data_dir))


RECALL_SQL = with_scored(
    f", c AS (SELECT model, {_CONFUSION} FROM scored GROUP BY model) "
    "SELECT model, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model; ties count one half."""
    return metrics.roc_auc(scored(spark, data_dir))


def auc_sql(source: str = "scored", by: str = "model") -> str:
    """Reference SQL body: exact AUC per ``by`` over ``source`` (label, score)."""
    return (f"sc AS (SELECT {by}, score, count(*) FILTER (WHERE label = 1) AS pos, "
            f"count(*) FILTER (WHERE label = 0) AS neg FROM {source} GROUP BY {by}, score), "
            f"cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY score ROWS BETWEEN "
            "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc), "
            f"auc AS (SELECT {by}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg, "
            "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / "
            f"(CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc FROM cum GROUP BY {by})")


ROC_AUC_SQL = with_scored(f", {auc_sql()} SELECT model, n_pos, n_neg, auc FROM auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from scores rounded into 100,000 ranges per model."""
    return metrics.approx_roc_auc(scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model, collinear intermediate points dropped, origin first."""
    return metrics.roc_curve(scored(spark, data_dir))


ROC_CURVE_SQL = with_scored(
    ", sc AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY model, score), "
    "t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM sc GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0), "
    "c AS (SELECT sc.model, score, pos, neg, P, N, "
    "sum(pos) OVER (PARTITION BY sc.model ORDER BY score DESC) AS tp, "
    "sum(neg) OVER (PARTITION BY sc.model ORDER BY score DESC) AS fp, "
    "row_number() OVER (PARTITION BY sc.model ORDER BY score DESC) AS k, "
    "count(*) OVER (PARTITION BY sc.model) AS d, "
    "lead(pos) OVER (PARTITION BY sc.model ORDER BY score DESC) AS npos, "
    "lead(neg) OVER (PARTITION BY sc.model ORDER BY score DESC) AS nneg "
    "FROM sc JOIN t ON sc.model = t.model), "
    "kept AS (SELECT * FROM c WHERE k = 1 OR k = d OR NOT (pos = npos AND neg = nneg)) "
    "SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER) AS point, "
    "score AS threshold, fp / N AS fpr, tp / P AS tpr FROM kept "
    "UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM t")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per model at thresholds 0.10 to 0.75 (score >= t)."""
    return metrics.threshold_sweep(scored(spark, data_dir))


_GRID_VALUES = ", ".join(f"({t!r}::DOUBLE)" for t in THRESHOLD_GRID)


def sweep_sql(source: str = "scored", by: str = "model") -> str:
    """Reference SQL body: the threshold sweep per ``by`` over ``source``."""
    return (f"grid AS (SELECT * FROM (VALUES {_GRID_VALUES}) g(threshold)), "
            f"sw0 AS (SELECT {by}, threshold, count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp, "
            "count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp, "
            f"count(*) FILTER (WHERE label = 1 AND NOT score >= threshold) AS fn FROM {source}, grid "
            f"GROUP BY {by}, threshold), "
            f"sweep AS (SELECT {by}, threshold, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, "
            "coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, "
            "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM sw0)")


THRESHOLD_SWEEP_SQL = with_scored(
    f", {sweep_sql()} SELECT model, threshold, tp, fp, fn, precision, recall, f1 FROM sweep")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the swept threshold with the highest F1 (ties to the lowest)."""
    return metrics.best_threshold(metrics.threshold_sweep(scored(spark, data_dir)))


BEST_THRESHOLD_SQL = with_scored(
    f", {sweep_sql()} SELECT model, threshold, precision, recall, f1 FROM (SELECT *, row_number() OVER "
    "(PARTITION BY model ORDER BY f1 DESC, threshold) AS rk FROM sweep) WHERE rk = 1")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows scored, accuracy and F1 at score > 0.5, and exact AUC."""
    return metrics.compare_models(scored(spark, data_dir))


def compare_sql(source: str = "scored") -> str:
    return (f"{auc_sql(source)}, cm AS (SELECT model, {_CONFUSION} FROM {source} GROUP BY model) "
            "SELECT cm.model, tn + fp + fn + tp AS n, (tp + tn) / (tn + fp + fn + tp) AS accuracy, auc.auc, "
            "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1 FROM cm JOIN auc ON cm.model = auc.model")


COMPARE_MODELS_SQL = with_scored(f", {compare_sql()}")


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployed model, ten equal-count score groups: mean logged score against observed readmission.

    A well-calibrated model's mean score tracks the observed rate in every
    group; ranks tie-break on encounter id so the groups are exact.
    """
    return metrics.calibration_deciles(scored(spark, data_dir))


CALIBRATION_BY_DECILE_SQL = with_scored(
    ", r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score, encounter_id) AS rk, "
    "count(*) OVER (PARTITION BY model) AS n FROM scored) "
    "SELECT model, CAST(floor(10 * (rk - 1) / n) AS INTEGER) AS decile, count(*) AS n, avg(score) AS mean_score, "
    "avg(CAST(label AS DOUBLE)) AS observed_rate, min(score) AS min_score, max(score) AS max_score "
    "FROM r GROUP BY model, decile")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's logged scores of a model have moved from its first month's.

    Every score event counts once, re-scores included; null and NaN scores
    are left out.
    """
    events = (read_table(spark, data_dir, RISK_SCORES).where("score IS NOT NULL AND NOT isnan(score)")
              .dropDuplicates(["score_id"])
              .select("model", F.date_format("scored_at", "yyyy-MM").alias("month"), "score"))
    return metrics.score_drift(events)


SCORE_DRIFT_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT score_id, model, strftime(scored_at, '%Y-%m') AS month, score FROM risk_scores
           WHERE score IS NOT NULL AND NOT isnan(score)),
f AS (SELECT model, min(month) AS month FROM s GROUP BY model),
b AS (SELECT s.model, s.score, row_number() OVER (PARTITION BY s.model ORDER BY s.score) AS rk,
      count(*) OVER (PARTITION BY s.model) AS n FROM s JOIN f ON s.model = f.model AND s.month = f.month),
cuts AS (SELECT model, k, min(score) AS cut FROM b CROSS JOIN range(1, 10) AS r(k)
         WHERE rk = (k * n + 9) // 10 GROUP BY model, k),
binned AS (SELECT s.model, s.month, s.score_id, count_if(c.cut < s.score) AS bin
           FROM s JOIN cuts c ON c.model = s.model GROUP BY s.model, s.month, s.score_id),
c AS (SELECT model, month, bin, count(*) AS n FROM binned GROUP BY model, month, bin),
t AS (SELECT model, month, sum(n) AS n FROM c GROUP BY model, month),
g AS (SELECT t.model, t.month, t.n, r.k AS bin, greatest(coalesce(c.n, 0) / CAST(t.n AS DOUBLE), 0.0001) AS p
      FROM t CROSS JOIN range(0, 10) AS r(k)
      LEFT JOIN c ON c.model = t.model AND c.month = t.month AND c.bin = r.k),
q AS (SELECT g.model, g.bin, g.p AS q FROM g JOIN f ON g.model = f.model AND g.month = f.month)
SELECT g.model, g.month, CAST(max(g.n) AS BIGINT) AS n, sum((p - q) * ln(p / q)) AS psi,
       sum((p - q) * ln(p / q)) > 0.25 AS drifted
FROM g JOIN q ON g.model = q.model AND g.bin = q.bin GROUP BY g.model, g.month"""


AUDITED = ("race", "gender", "age")


def audit_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each deployed model does within every race, gender and age group.

    Unequal recall or false positive rates show whom a model serves worse.
    Missing values, and encounters without a feature row, form a group of their own.
    """
    rows = read_table(spark, data_dir, ENCOUNTERS).select("encounter_id", "extracted_at", *AUDITED)
    people = latest_version(rows).select("encounter_id", *[
        F.when(~strip_space(F.col(c)).isin("?", ""), strip_space(F.col(c))).alias(c) for c in AUDITED])
    return metrics.subgroup_report(scored(spark, data_dir).join(people, "encounter_id", "left"), AUDITED)


def _audit_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT s.model, '{c}' AS attribute, CASE WHEN {sqltext.strip('e.' + c)} NOT IN ('?', '') "
        f"THEN {sqltext.strip('e.' + c)} END AS value, s.label, s.score FROM scored s LEFT JOIN e USING (encounter_id)"
        for c in AUDITED)
    return with_scored(
        ", e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at DESC) "
        f"AS rn FROM encounters) WHERE rn = 1), g AS ({values}), "
        "r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, attribute, value, score) - 1) / 2.0 AS rk "
        "FROM g WINDOW w AS (PARTITION BY model, attribute, value ORDER BY score)) "
        "SELECT model, attribute, value, count(*) AS n, count_if(label = 1) AS n_pos, avg(score) AS mean_score, "
        "coalesce(count_if(label = 1 AND score > 0.5) / nullif(count_if(label = 1), 0), 0.0) AS recall, "
        "coalesce(count_if(label = 0 AND score > 0.5) / nullif(count_if(label = 0), 0), 0.0) AS false_positive_rate, "
        "(sum(rk) FILTER (WHERE label = 1) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0) "
        "/ nullif(CAST(count_if(label = 1) AS DOUBLE) * count_if(label = 0), 0) AS auc "
        "FROM r GROUP BY model, attribute, value")


AUDIT_SUBGROUPS_SQL = _audit_sql()


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one deployed model ranks patients better than another by more than chance."""
    return metrics.auc_differences(scored(spark, data_dir))


AUC_SIGNIFICANCE_SQL = with_scored("""
, p AS (SELECT a.model AS model_a, b.model AS model_b, a.label, a.score AS sa, b.score AS sb
        FROM scored a JOIN scored b ON a.encounter_id = b.encounter_id AND a.model < b.model),
r AS (SELECT *, rank() OVER (PARTITION BY model_a, model_b ORDER BY sa) + (count(*) OVER (PARTITION BY model_a, model_b, sa) - 1) / 2.0
        - rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sa)
        - (count(*) OVER (PARTITION BY model_a, model_b, label, sa) - 1) / 2.0 AS la,
      rank() OVER (PARTITION BY model_a, model_b ORDER BY sb) + (count(*) OVER (PARTITION BY model_a, model_b, sb) - 1) / 2.0
        - rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sb)
        - (count(*) OVER (PARTITION BY model_a, model_b, label, sb) - 1) / 2.0 AS lb,
      count(*) OVER (PARTITION BY model_a, model_b) - count(*) OVER (PARTITION BY model_a, model_b, label) AS others FROM p),
m AS (SELECT model_a, model_b, count_if(label = 1) AS n_pos, count_if(label = 0) AS n_neg,
      avg(la / nullif(others, 0)) FILTER (WHERE label = 1) AS auc_a, avg(lb / nullif(others, 0)) FILTER (WHERE label = 1) AS auc_b,
      sqrt(var_samp((la - lb) / nullif(others, 0)) FILTER (WHERE label = 1) / count_if(label = 1)
           + var_samp((la - lb) / nullif(others, 0)) FILTER (WHERE label = 0) / count_if(label = 0)) AS se
      FROM r GROUP BY model_a, model_b)
SELECT *, CASE WHEN se >= 1e-12 THEN (auc_a - auc_b) / se END AS z FROM m""")
