"""Physical plans: built-in expressions only, partial aggregation, pruned scans."""

import contextlib
import io

import pytest

from sqlcheck import data_dir
from wardstat.operators import cleaning, sampling
from wardstat.plans import cohort, extracts, profile, scores

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = [cohort.first_encounter_per_patient, cohort.load_encounters, cohort.age_midpoint,
              profile.correlation_matrix, profile.inpatient_box_stats, scores.roc_curve,
              scores.threshold_sweep, extracts.normalize_header_names]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)


def test_dedup_aggregates_before_shuffle(spark):
    folder = data_dir("sf0.01")
    for df in (cohort.first_encounter_per_patient(spark, folder),
               cleaning.cohort_from_feeds(cohort.encounters(spark, folder), cohort.outcomes(spark, folder)),
               scores.scored_log(spark.read.parquet(f"{folder}/risk_scores.parquet"),
                                 spark.read.parquet(f"{folder}/readmissions.parquet"))):
        text = plan(df)
        assert "partial_max" in text
        assert "SinglePartition" not in text


def test_ranks_spread_over_ranges(spark):
    folder = data_dir("sf0.01")
    ranked = sampling.stratified_split(profile.cohort(spark, folder), "readmitted", "encounter_id")
    text = plan(ranked)
    assert "hashpartitioning(readmitted" in text and "_r" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(cohort.age_midpoint(spark, data_dir("sf0.01")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert read == "ReadSchema: struct<encounter_id:bigint,age:string,extracted_at:timestamp_ntz>"


def test_models_and_profiles_leave_unread_columns_out_of_the_shuffle(spark):
    folder = data_dir("sf0.01")
    text = plan(cohort.study_rows(cohort.encounters(spark, folder), cohort.outcomes(spark, folder)))
    assert "insulin" in text and "diag_1" not in text and "medical_specialty" not in text


def test_study_columns_are_those_of_the_cohort(spark):
    folder = data_dir("odd")
    narrow = cohort.study_rows(cohort.encounters(spark, folder), cohort.outcomes(spark, folder))
    whole = cleaning.cohort_from_feeds(cohort.encounters(spark, folder), cohort.outcomes(spark, folder))
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, whole.select(*cohort.STUDY_COLUMNS).collect()))
