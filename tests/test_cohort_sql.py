"""Cohort jobs against their reference SQL at sf0.01."""

import pytest

from sqlcheck import assert_matches_sql, data_dir
from wardstat.plans import cohort

CASES = [
    (cohort.binarize_readmitted, cohort.BINARIZE_READMITTED_SQL),
    (cohort.first_encounter_per_patient, cohort.FIRST_ENCOUNTER_PER_PATIENT_SQL),
    (cohort.attach_targets, cohort.ATTACH_TARGETS_SQL),
    (cohort.load_encounters, cohort.LOAD_ENCOUNTERS_SQL),
    (cohort.null_sentinels, cohort.NULL_SENTINELS_SQL),
    (cohort.age_midpoint, cohort.AGE_MIDPOINT_SQL),
    (cohort.read_first_available_encounters, cohort.READ_FIRST_AVAILABLE_SQL),
    (cohort.prepare_cohort, cohort.PREPARE_COHORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)
