"""Model jobs: optimality of the logistic fit, held-out AUC, importances and reuse."""

from uuid import uuid4

from pyspark.sql import functions as F

from sqlcheck import data_dir
from wardstat.operators import metrics, models
from wardstat.plans import study
from wardstat.spec import FEATURE_COLUMNS


def test_logistic_reaches_optimum(spark):
    folder = data_dir("sf0.01")
    coef = {r["term"]: r["coefficient"] for r in study.fit_logistic(spark, folder).collect()}
    assert list(coef) == list(FEATURE_COLUMNS) + ["intercept"]
    train = study.split_rows(spark, folder, "train")
    n_train = train.count()
    grad = models.logistic_gradient(train, [coef[f] for f in FEATURE_COLUMNS], coef["intercept"])
    assert max(abs(g) for g in grad) < 1e-4 * n_train


def test_scores_and_auc(spark):
    folder = data_dir("sf0.01")
    scored = study.score_encounters(spark, folder).cache()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    per_row = scored.groupBy("encounter_id").count().where("count != 3").count()
    assert per_row == 0
    aucs = {r["model"]: r["auc"] for r in metrics.roc_auc(scored).collect()}
    assert set(aucs) == {"logistic", "forest", "boosted"}
    assert all(a >= 0.6 for a in aucs.values()), aucs
    summary = {r["model"]: r for r in study.train_models(spark, folder).collect()}
    for m, row in summary.items():
        assert abs(row["auc"] - aucs[m]) < 1e-12
        assert 0 <= row["accuracy"] <= 1 and 0 <= row["f1"] <= 1


def test_boosting_grows_trees(spark):
    folder = data_dir("sf0.01")
    trees = study.fitted_trees(spark, folder, "boosted")
    assert trees.select("tree").distinct().count() == 300
    assert trees.where("feature >= 0").select("tree").distinct().count() >= 270
    held = study.fit_boosted(spark, folder)
    assert held.select("score").distinct().count() > held.count() / 4


def test_importances_sum_to_one(spark):
    folder = data_dir("sf0.01")
    for job in (study.forest_importances, study.boosted_importances):
        rows = job(spark, folder).collect()
        assert len(rows) == 16 and all(r["importance"] >= 0 for r in rows)
        assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    ranks = study.rank_features(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 17))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranks, ranks[1:]))
    assert study.top_features(spark, folder).count() == 8


def test_stored_models_are_reused(spark):
    folder = data_dir("sf0.01")
    first = study.fit_boosted(spark, folder).orderBy("encounter_id").collect()
    again = study.fit_boosted(spark, folder).orderBy("encounter_id").collect()
    assert first == again


def test_tune_threshold_marks_one_best(spark):
    folder = data_dir("sf0.01")
    rows = study.tune_threshold(spark, folder).collect()
    assert len(rows) == 14 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["f1"] == max(r["f1"] for r in rows)


def test_a_job_fits_only_the_models_that_it_needs(spark, monkeypatch):
    folder, fitted, fit = data_dir("sf0.01"), [], models.fit
    monkeypatch.setattr(study, "input_key", lambda *a: uuid4().hex)  # nothing stored
    monkeypatch.setattr(models, "fit", lambda rows, candidates, *a: fitted.extend(candidates) or fit(rows, candidates, *a))
    assert study.fit_logistic(spark, folder).count() == 17
    assert [one.model for one in fitted] == ["logistic"]
