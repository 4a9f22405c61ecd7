"""Streaming jobs: final tables equal the batch answers, also across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, data_dir
from wardstat.plans import cohort
from wardstat.streaming import monitors, tables
from wardstat.streaming.scoring import stream_score_encounters

CASES = [
    (tables.latest_encounter_version, cohort.LATEST_ENCOUNTER_VERSION_SQL),
    (tables.stream_cohort_first_encounters, cohort.FIRST_ENCOUNTER_PER_PATIENT_SQL),
    (tables.stream_attach_outcomes, tables.STREAM_ATTACH_OUTCOMES_SQL),
    (monitors.stream_readmission_monitor, monitors.STREAM_READMISSION_MONITOR_SQL),
    (monitors.stream_model_monitor, monitors.STREAM_MODEL_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_matches_sql(job(spark, folder), sql, folder)


def _split_feed(spark, source, name, order, parts):
    """Rows of table ``name`` cut into ``parts`` batches in ``order`` (small test tables only)."""
    rows = spark.read.parquet(f"{source}/{name}.parquet").withColumn(
        "_b", F.ntile(parts).over(Window.orderBy(order, "encounter_id")))
    return [rows.where(F.col("_b") == b).drop("_b") for b in range(1, parts + 1)]


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_stream_survives_restart(spark, job, sql):
    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="feed-")
    enc = _split_feed(spark, source, "encounters", "extracted_at", 4)
    out = _split_feed(spark, source, "readmissions", "recorded_at", 4)
    for i in range(2):
        enc[i].write.parquet(os.path.join(folder, "encounters.parquet"), mode="append")
        out[i].write.parquet(os.path.join(folder, "readmissions.parquet"), mode="append")
    job(spark, folder, max_files_per_batch=1)  # a first run over half the feed, then a stop
    for i in range(2, 4):
        enc[i].write.parquet(os.path.join(folder, "encounters.parquet"), mode="append")
        out[i].write.parquet(os.path.join(folder, "readmissions.parquet"), mode="append")
    final = job(spark, folder, max_files_per_batch=1)
    assert_matches_sql(final, sql, source)


def test_stream_scores_in_range(spark):
    folder = data_dir("sf0.01")
    scores = stream_score_encounters(spark, folder)
    n_enc = spark.read.parquet(f"{folder}/encounters.parquet").select("encounter_id").distinct().count()
    assert scores.count() == n_enc
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    again = stream_score_encounters(spark, folder)
    assert again.exceptAll(scores).count() == 0


def test_upsert_log_snapshots(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    from wardstat.streaming.sinks import UpsertLog
    schema = StructType([StructField("k", LongType()), StructField("v", StringType())])
    log = UpsertLog(os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t"), "k", schema, snapshot_every=2)
    for b in range(6):
        rows = [(k, f"b{b}") for k in range(b, b + 3)]
        log.write_batch(spark.createDataFrame(rows, schema), b)
        log.write_batch(spark.createDataFrame(rows, schema), b)  # a replayed batch changes nothing
    got = {r["k"]: r["v"] for r in log.read(spark).collect()}
    assert got == {0: "b0", 1: "b1", 2: "b2", 3: "b3", 4: "b4", 5: "b5", 6: "b5", 7: "b5"}
    assert {r["k"]: r["v"] for r in log.read(spark, upto=2).collect()} == {0: "b0", 1: "b1", 2: "b2", 3: "b2", 4: "b2"}


def test_stream_score_correction_replaces_score(spark):
    from wardstat.plans import model_input, study
    from wardstat.streaming.scoring import score_rows
    source = data_dir("sf0.01")
    modes, codes = model_input.modes(spark, source), model_input.codes(spark, source)
    model = study.fitted_models(spark, source)
    rows = spark.read.parquet(f"{source}/encounters.parquet").where(F.col("num_medications").isNotNull()).limit(20)
    first = rows.cache()
    # The correction: same encounters, a later extract time and more medications (made up for the test).
    later = first.withColumn("extracted_at", F.col("extracted_at") + F.expr("INTERVAL 1 DAY")) \
        .withColumn("num_medications", F.col("num_medications") + 25)
    folder = tempfile.mkdtemp(prefix="scorefeed-")
    first.write.parquet(os.path.join(folder, "encounters.parquet"), mode="append")
    stream_score_encounters(spark, folder, 1, modes=modes, codes=codes, model=model)
    later.write.parquet(os.path.join(folder, "encounters.parquet"), mode="append")
    got = {r["encounter_id"]: r for r in
           stream_score_encounters(spark, folder, 1, modes=modes, codes=codes, model=model).collect()}
    want = {r["encounter_id"]: r for r in score_rows(later, modes, codes, model).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert got[k]["extracted_at"] == r["extracted_at"]
        assert (got[k]["score"] is None and r["score"] is None) or abs(got[k]["score"] - r["score"]) < 1e-12


def test_stream_scores_keep_their_model(spark, monkeypatch):
    from wardstat.plans import study
    source, folder = data_dir("sf0.01"), tempfile.mkdtemp(prefix="pinned-")
    spark.read.parquet(f"{source}/readmissions.parquet").write.parquet(os.path.join(folder, "readmissions.parquet"))
    rows = spark.read.parquet(f"{source}/encounters.parquet")
    rows.where("encounter_id % 5 > 0").write.parquet(os.path.join(folder, "encounters.parquet"))
    fitted = study.fitted_models(spark, source)
    fits = []
    monkeypatch.setattr(study, "fitted_models", lambda *a: fits.append(a) or fitted)
    before = {r.encounter_id: r.score for r in stream_score_encounters(spark, folder).collect()}
    rows.where("encounter_id % 5 = 0").write.parquet(os.path.join(folder, "encounters.parquet"), mode="append")
    after = {r.encounter_id: r.score for r in stream_score_encounters(spark, folder).collect()}
    assert len(fits) == 1
    assert len(after) > len(before) and all(after[k] == v for k, v in before.items())
