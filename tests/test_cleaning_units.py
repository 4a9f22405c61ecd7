"""Cleaning operators on small built tables, odd rows included."""

from pyspark.sql import functions as F

from wardstat.functions.text import bin_midpoint, binary_label, normalize_name, null_sentinels
from wardstat.operators import cleaning


def test_age_midpoint_cases(spark):
    ages = ["[70-80)", "[0-25)", "42", ">75", "[-5-5)", "7.5-9", None, "[70-80", "unknown", "?", " 30 -40"]
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    got = [r[0] for r in df.select(bin_midpoint(F.col("age"))).collect()]
    assert got == [75, 5, 47, None, None, None, None, 75, None, None, 35]


def test_binary_label_cases(spark):
    vals = ["<30", "\t<30 ", " <30", ">30", "NO", "no", None, "<30\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(binary_label(F.col("v"))).collect()] == [1, 1, 1, 0, 0, 0, 0, 1]


def test_null_sentinels_whole_cell_only(spark):
    df = spark.createDataFrame([("?", "None", 1), (" ?", "none", 2), ("None ", "x", 3)], "a string, b string, n int")
    got = null_sentinels(df).collect()
    assert [tuple(r) for r in got] == [(None, None, 1), (" ?", "none", 2), ("None ", "x", 3)]


def test_normalize_name():
    assert normalize_name(" Patient Nbr ") == "patient_nbr"
    assert normalize_name("HbA1c Result") == "A1Cresult"
    assert normalize_name("A1Cresult") == "A1Cresult"
    assert normalize_name("diabetesMed") == "diabetesmed"


def test_first_per_patient_null_group_and_versions(spark):
    rows = [(9, 1, "2020-01-01", "a"), (3, 1, "2020-01-01", "old"), (3, 1, "2020-02-01", "new"),
            (7, None, "2020-01-01", "n7"),
            (5, None, "2020-01-01", "n5"), (4, None, "2020-01-01", "n4")]
    df = spark.createDataFrame(rows, "encounter_id long, patient_nbr long, extracted_at string, v string") \
        .withColumn("extracted_at", F.to_timestamp_ntz("extracted_at"))
    got = {(r["patient_nbr"], r["encounter_id"], r["v"]) for r in cleaning.first_per_patient(df).collect()}
    assert got == {(1, 3, "new"), (None, 4, "n4")}


def test_load_requires_target_and_adds_a1c(spark):
    enc = spark.createDataFrame([(1, 10)], "encounter_id long, patient_nbr long")
    out = spark.createDataFrame([(1, "<30")], "encounter_id long, readmitted string")
    loaded = cleaning.load_encounters(enc, out)
    assert "A1Cresult" in loaded.columns and loaded.collect()[0]["A1Cresult"] is None
    try:
        cleaning.load_encounters(enc, spark.createDataFrame([(1, "x")], "encounter_id long, other string"))
        raise AssertionError("expected a missing-target error")
    except KeyError:
        pass


def test_cohort_from_feeds_equals_join_first(spark):
    enc = spark.createDataFrame(
        [(1, 10, "2020-01-01", "?"), (1, 10, "2020-03-01", "[70-80)"), (2, 10, "2020-01-01", "[50-60)"),
         (5, None, "2020-01-01", "[10-20)"), (6, 11, "2020-01-01", "None")],
        "encounter_id long, patient_nbr long, extracted_at string, age string") \
        .withColumn("extracted_at", F.to_timestamp_ntz("extracted_at"))
    out = spark.createDataFrame(
        [(1, "<30", "2020-05-01"), (1, "NO", "2020-06-01"), (3, "\t<30", None), (6, None, None)],
        "encounter_id long, readmitted string, recorded_at string") \
        .withColumn("recorded_at", F.to_timestamp_ntz("recorded_at"))
    direct = cleaning.prepare_cohort(cleaning.load_encounters(enc, out))
    reduced = cleaning.cohort_from_feeds(enc, out)
    assert direct.columns == reduced.columns
    assert direct.exceptAll(reduced).count() == 0 and reduced.exceptAll(direct).count() == 0
    rows = {r["patient_nbr"]: r for r in reduced.collect()}
    assert rows[10]["encounter_id"] == 1 and rows[10]["readmitted"] == 0 and rows[10]["age_numeric"] == 75
    assert rows[None]["encounter_id"] == 3 and rows[None]["readmitted"] == 1


def test_read_first_available_falls_back_and_fails(spark):
    import os
    import tempfile

    import pytest

    from wardstat.sources.tables import read_first_available
    folder = tempfile.mkdtemp(prefix="sources-")
    second = os.path.join(folder, "second")
    spark.range(3).write.parquet(second)
    missing = os.path.join(folder, "missing")
    assert read_first_available(spark, [missing, second]).count() == 3
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [missing, os.path.join(folder, "also-missing")])
    # A later location is never read once an earlier one exists.
    first = os.path.join(folder, "first")
    spark.range(5).write.parquet(first)
    assert read_first_available(spark, [first, missing]).count() == 5


def test_colliding_names_are_an_error(spark):
    import pytest
    enc = spark.createDataFrame([(1, "x", "y")], "encounter_id long, `Patient Nbr` string, patient_nbr string")
    out = spark.createDataFrame([(1, "<30")], "encounter_id long, readmitted string")
    with pytest.raises(ValueError):
        cleaning.load_encounters(enc, out)


def test_unmatched_summary_counts_rows(spark):
    enc = spark.createDataFrame([(1,), (1,), (2,), (3,)], "encounter_id long")
    out = spark.createDataFrame([(1,), (1,), (1,), (4,), (4,)], "encounter_id long")
    got = {r["side"]: r["n_rows"] for r in cleaning.unmatched_summary(enc, out).collect()}
    assert got == {"matched": 6, "features_only": 2, "targets_only": 2}
    assert cleaning.attach_targets(enc, out).count() == sum(got.values())
