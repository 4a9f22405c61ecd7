"""Profiling jobs against their reference SQL."""

import pytest

from sqlcheck import assert_matches_sql, data_dir
from wardstat.plans import profile

CASES = [
    (profile.table_shape, profile.TABLE_SHAPE_SQL),
    (profile.missing_value_profile, profile.MISSING_VALUE_PROFILE_SQL),
    (profile.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
    (profile.positive_rate, profile.POSITIVE_RATE_SQL),
    (profile.age_histogram_by_class, profile.AGE_HISTOGRAM_BY_CLASS_SQL),
    (profile.stay_histogram_by_class, profile.STAY_HISTOGRAM_BY_CLASS_SQL),
    (profile.inpatient_box_stats, profile.INPATIENT_BOX_STATS_SQL),
    (profile.insulin_by_readmission, profile.INSULIN_BY_READMISSION_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.column_modes, profile.COLUMN_MODES_SQL),
    (profile.readmission_by_specialty, profile.READMISSION_BY_SPECIALTY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)
