"""Score encounters as they land in the feed with the stored boosted model.

Each micro-batch carries the encounters whose latest version changed; they
are cleaned as the cohort is (placeholders nulled, numeric age), imputed and
coded with the stored modes and codes (values unseen when fitting get code
k), assembled, scored, and upserted by encounter id, so a correction
replaces its earlier score.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType, LongType

from wardstat.functions.text import bin_midpoint, null_sentinels
from wardstat.operators import features as feat
from wardstat.operators import models
from wardstat.operators.cleaning import latest_version
from wardstat.sources.store import path_exists, rename
from wardstat.sources.tables import ENCOUNTERS, table_path
from wardstat.spec import CATEGORICAL_FEATURES, FEATURE_COLUMNS
from wardstat.streaming.sinks import UpsertLog, run_available, stream_home, stream_table

SCORE_SCHEMA = StructType([StructField("encounter_id", LongType()), StructField("extracted_at", TimestampNTZType()),
                           StructField("score", DoubleType())])


def score_rows(rows: DataFrame, modes: DataFrame, codes: DataFrame, model: models.Fitted) -> DataFrame:
    """``(encounter_id, extracted_at, score)`` for encounter rows; null score when a feature is null."""
    cleaned = null_sentinels(rows).withColumn("age_numeric", bin_midpoint(F.col("age")))
    imputed = feat.impute_modes(cleaned, modes)
    encoded = feat.encode(imputed, codes, CATEGORICAL_FEATURES)
    assembled = feat.assemble(encoded, FEATURE_COLUMNS).select("encounter_id", "extracted_at", "features")
    scored = models.score(model, assembled.withColumn("source", F.lit("all")), models.Candidate("boosted"),
                          keep=("encounter_id", "extracted_at"))
    incomplete = (assembled.where(~F.forall(F.col("features"), lambda x: x.isNotNull()))
                  .select("encounter_id", "extracted_at", F.lit(None).cast("double").alias("score")))
    return scored.unionByName(incomplete)


def published_model(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame, models.Fitted]:
    """Modes, codes and boosted model stored together under ``path``; fitted and published there if absent."""
    if not path_exists(spark, path):
        from wardstat.plans import model_input, study
        staging = f"{path}.{uuid.uuid4().hex[:12]}.staging"
        model_input.modes(spark, data_dir).write.parquet(f"{staging}/modes")
        model_input.codes(spark, data_dir).write.parquet(f"{staging}/codes")
        fitted = study.fitted_models(spark, data_dir, ["boosted"])
        fitted.trees.write.parquet(f"{staging}/trees")
        fitted.linear.write.parquet(f"{staging}/linear")
        rename(spark, staging, path)
    return (spark.read.parquet(f"{path}/modes"), spark.read.parquet(f"{path}/codes"),
            models.Fitted(spark.read.parquet(f"{path}/trees"), spark.read.parquet(f"{path}/linear")))


def stream_score_encounters(spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None,
                            modes: DataFrame | None = None, codes: DataFrame | None = None,
                            model=None) -> DataFrame:
    """Scores of the latest version of every encounter in the feed, kept current as rows land.

    By default the encodings and model are those that the first call fitted on
    the study tables of ``data_dir`` and published beside the score table, so
    that one model stands behind all scores however many files arrive.
    """
    home = stream_home(spark, "stream_score_encounters", [table_path(data_dir, ENCOUNTERS)])
    if modes is None or codes is None or model is None:
        stored = published_model(spark, data_dir, f"{home}/published")
        modes, codes, model = (given if given is not None else own for given, own in zip((modes, codes, model), stored))
    modes, codes = modes.cache(), codes.cache()
    src = stream_table(spark, data_dir, ENCOUNTERS, max_files_per_batch=max_files_per_batch)
    sink = UpsertLog(f"{home}/table", "encounter_id", SCORE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(score_rows(batch, modes, codes, model), batch_id)

    run_available(latest_version(src).writeStream.outputMode("update").foreachBatch(write), f"{home}/checkpoint")
    return sink.read(spark)
