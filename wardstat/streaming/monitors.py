"""Streaming monitors: readmission rate by admission month, and each deployed
model's AUC by scoring month, kept current as encounters, scores and late
outcomes arrive.

Each monitor is a keyed streaming aggregation that keeps the latest
encounter version, outcome or score per key in the state store (restored
from the checkpoint after a restart) and upserts changed keys into an
:class:`~wardstat.streaming.sinks.UpsertLog`.  A micro-batch costs work in
proportion to its own rows, all of it in built-in expressions.  The monthly
figures are an aggregate over the current per-key tables, so an outcome that
arrives months late moves its encounter from one count to another the next
time the monitor is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardstat.functions.text import binary_label
from wardstat.operators.metrics import auc_from_counts
from wardstat.sources.tables import ENCOUNTERS, READMISSIONS, RISK_SCORES, table_path
from wardstat.streaming.sinks import UpsertLog, run_available, stream_home, stream_table


def _keyed_latest(spark: SparkSession, stream: DataFrame, keys, home: str) -> DataFrame:
    """Run ``stream`` (already aggregated per ``keys``) into an upsert table and read it back."""
    schema = StructType([StructField(f.name, f.dataType) for f in stream.schema.fields])
    sink = UpsertLog(f"{home}/table", keys, schema)
    run_available(stream.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{home}/checkpoint")
    return sink.read(spark)


def _latest_labels(spark: SparkSession, data_dir: str, home: str, max_files_per_batch) -> DataFrame:
    """Per encounter: its latest outcome as a 0/1 label (a null recording time counts as earliest)."""
    out = stream_table(spark, data_dir, READMISSIONS, max_files_per_batch=max_files_per_batch)
    latest = out.groupBy("encounter_id").agg(
        F.max(F.struct(F.col("recorded_at"), binary_label(F.col("readmitted")).alias("label"))).alias("o"))
    return _keyed_latest(spark, latest, "encounter_id", f"{home}/outcomes").select(
        "encounter_id", F.col("o.label").alias("label"))


def stream_readmission_monitor(spark: SparkSession, data_dir: str,
                               max_files_per_batch: int | None = None) -> DataFrame:
    """Encounters, encounters with an outcome, readmissions and the rate per admission month.

    Each encounter counts once, in the month of its latest version, with its
    latest outcome.
    """
    enc = stream_table(spark, data_dir, ENCOUNTERS, max_files_per_batch=max_files_per_batch)
    home = stream_home(spark, "stream_readmission_monitor",
                       [table_path(data_dir, ENCOUNTERS), table_path(data_dir, READMISSIONS)])
    versions = enc.groupBy("encounter_id").agg(
        F.max(F.struct(F.col("extracted_at"), F.date_format("admitted_at", "yyyy-MM").alias("month"))).alias("e"))
    months = _keyed_latest(spark, versions, "encounter_id", f"{home}/encounters").select(
        "encounter_id", F.col("e.month").alias("month"))
    labels = _latest_labels(spark, data_dir, home, max_files_per_batch)
    joined = months.join(labels.withColumn("_has", F.lit(1)), "encounter_id", "left")
    return (joined.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_encounters"),
                 F.count("_has").alias("n_with_outcome"),
                 F.count_if(F.col("label") == 1).alias("n_readmitted"))
            .withColumn("rate", F.try_divide(F.col("n_readmitted").cast("double"), F.col("n_with_outcome"))))


def stream_model_monitor(spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Scored rows, positives and exact AUC per model and scoring month, with late outcomes counted.

    Per (model, encounter) the latest score event counts (ties to the
    highest score id); a null score drops the pair; encounters without an
    outcome are left out.
    """
    scores = stream_table(spark, data_dir, RISK_SCORES, max_files_per_batch=max_files_per_batch)
    home = stream_home(spark, "stream_model_monitor",
                       [table_path(data_dir, RISK_SCORES), table_path(data_dir, READMISSIONS)])
    latest = scores.groupBy("model", "encounter_id").agg(
        F.max(F.struct("scored_at", "score_id", "score")).alias("s"))
    kept = (_keyed_latest(spark, latest, ["model", "encounter_id"], f"{home}/scores")
            .where(F.col("s.score").isNotNull())
            .select("model", "encounter_id", F.date_format("s.scored_at", "yyyy-MM").alias("month"),
                    F.col("s.score").alias("score")))
    labels = _latest_labels(spark, data_dir, home, max_files_per_batch)
    counts = (kept.join(labels, "encounter_id")
              .groupBy("model", "month", "score")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    auc = auc_from_counts(counts, ["model", "month"])
    return auc.select("model", "month", (F.col("n_pos") + F.col("n_neg")).alias("n"), "n_pos", "auc")


# Final tables after all rows arrived, as reference SQL over the whole feeds.
_LATEST_LABEL_SQL = (
    "SELECT encounter_id, CASE WHEN regexp_replace(readmitted, '^\\s+|\\s+$', '', 'g') = '<30' THEN 1 ELSE 0 END "
    "AS label FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_at DESC NULLS LAST, "
    "readmitted DESC NULLS LAST) AS rn FROM readmissions) WHERE rn = 1")

STREAM_READMISSION_MONITOR_SQL = (
    "WITH e AS (SELECT encounter_id, max(strftime(admitted_at, '%Y-%m')) AS month FROM (SELECT *, rank() OVER "
    "(PARTITION BY encounter_id ORDER BY extracted_at DESC) AS rk FROM encounters) WHERE rk = 1 GROUP BY 1), "
    f"o AS ({_LATEST_LABEL_SQL}), "
    "j AS (SELECT e.month, o.encounter_id IS NOT NULL AS has_o, coalesce(o.label, 0) AS label "
    "FROM e LEFT JOIN o ON e.encounter_id = o.encounter_id) "
    "SELECT month, count(*) AS n_encounters, count(*) FILTER (WHERE has_o) AS n_with_outcome, "
    "count(*) FILTER (WHERE has_o AND label = 1) AS n_readmitted, "
    "count(*) FILTER (WHERE has_o AND label = 1) / nullif(count(*) FILTER (WHERE has_o), 0) AS rate "
    "FROM j GROUP BY month")

STREAM_MODEL_MONITOR_SQL = (
    "WITH s AS (SELECT model, encounter_id, score, scored_at, row_number() OVER (PARTITION BY model, encounter_id "
    "ORDER BY scored_at DESC, score_id DESC) AS rn FROM risk_scores), "
    f"o AS ({_LATEST_LABEL_SQL}), "
    "scored AS (SELECT s.model, strftime(s.scored_at, '%Y-%m') AS month, o.label, s.score FROM s "
    "JOIN o ON s.encounter_id = o.encounter_id WHERE s.rn = 1 AND s.score IS NOT NULL), "
    "sc AS (SELECT model, month, score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY model, month, score), "
    "cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, month ORDER BY score ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc) "
    "SELECT model, month, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_pos, "
    "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / "
    "(CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc FROM cum GROUP BY model, month")
