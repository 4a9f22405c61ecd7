"""Cross-validation: 15 refits, AUCs in range, each model's mean at least 0.60."""

from sqlcheck import data_dir
from wardstat.plans import study


def test_cross_validation_laws(spark):
    folder = data_dir("sf0.01")
    rows = study.cross_validate(spark, folder).collect()
    assert sorted((r["model"], r["fold"]) for r in rows) == sorted(
        (m, k) for m in ("logistic", "forest", "boosted") for k in range(5))
    assert all(0.0 <= r["auc"] <= 1.0 for r in rows)
    summary = {r["model"]: r for r in study.cv_summary(spark, folder).collect()}
    for model, row in summary.items():
        aucs = [r["auc"] for r in rows if r["model"] == model]
        mean = sum(aucs) / len(aucs)
        assert abs(row["mean_auc"] - mean) < 1e-12
        assert abs(row["std_auc"] - (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5) < 1e-12
        assert mean >= 0.60, (model, mean)


def test_fold_scores_are_made_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("forest", fold, i % 2, float(i % 2 if fold else -i)) for fold in (0, 1) for i in range(10)],
                                 "model string, fold int, label int, score double")
    found = study.grouped_auc(rows.mapInArrow(counted, rows.schema), "fold").collect()
    assert sorted(map(tuple, found)) == [("forest", 0, 0.4), ("forest", 1, 1.0)] and seen.value == 20


def test_tuning_chooses_on_folds_and_tests_the_best(spark):
    folder = data_dir("sf0.01")
    rows = study.tune_models(spark, folder).collect()
    assert sorted((r["model"], r["max_depth"]) for r in rows) == [("boosted", 3), ("boosted", 6), ("forest", 5), ("forest", 10)]
    means = {r["model"]: r["mean_auc"] for r in study.cv_summary(spark, folder).collect()}
    for r in rows:
        same = [o for o in rows if o["model"] == r["model"]]
        assert r["best"] == (r["mean_auc"] == max(o["mean_auc"] for o in same)) == (r["test_auc"] is not None)
        if r["max_depth"] in (6, 10):
            assert abs(r["mean_auc"] - means[r["model"]]) < 1e-9
