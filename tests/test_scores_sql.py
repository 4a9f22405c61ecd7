"""Score-log evaluation jobs against their reference SQL."""

import pytest

from sqlcheck import assert_matches_sql, data_dir
from wardstat.plans import followup, scores

CASES = [
    (scores.predict_label, scores.PREDICT_LABEL_SQL),
    (scores.apply_threshold, scores.APPLY_THRESHOLD_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.accuracy, scores.ACCURACY_SQL),
    (scores.precision, scores.PRECISION_SQL),
    (scores.recall, scores.RECALL_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.roc_curve, scores.ROC_CURVE_SQL),
    (scores.threshold_sweep, scores.THRESHOLD_SWEEP_SQL),
    (scores.best_threshold, scores.BEST_THRESHOLD_SQL),
    (scores.compare_models, scores.COMPARE_MODELS_SQL),
    (scores.calibration_by_decile, scores.CALIBRATION_BY_DECILE_SQL),
    (scores.score_drift_by_month, scores.SCORE_DRIFT_BY_MONTH_SQL),
    (scores.audit_subgroups, scores.AUDIT_SUBGROUPS_SQL),
    (followup.derive_outcomes, followup.DERIVE_OUTCOMES_SQL),
    (followup.followup_worklist, followup.FOLLOWUP_WORKLIST_SQL),
    (followup.reconcile_medications, followup.RECONCILE_MEDICATIONS_SQL),
    (followup.readmission_free_survival, followup.READMISSION_FREE_SURVIVAL_SQL),
    (scores.auc_significance, scores.AUC_SIGNIFICANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_approx_auc_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = {r["model"]: r for r in scores.roc_auc(spark, folder).collect()}
    approx = {r["model"]: r for r in scores.approx_roc_auc(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for m, row in approx.items():
        assert (row["n_pos"], row["n_neg"]) == (exact[m]["n_pos"], exact[m]["n_neg"])
        assert abs(row["auc"] - exact[m]["auc"]) < 0.005
