"""Metrics and profiling operators on small built tables with known answers."""

import pytest
from pyspark.sql import functions as F

from wardstat.operators import features, metrics, profiling, running

PAIRS = [(1, .9), (0, .7), (1, .5), (0, .5), (1, .3), (0, .1)]


def scored(spark, pairs=PAIRS, model="m"):
    return spark.createDataFrame([(model, i, y, s) for i, (y, s) in enumerate(pairs)],
                                 "model string, encounter_id long, label int, score double")


def test_confusion_and_rates(spark):
    c = metrics.confusion_counts(scored(spark)).collect()[0]
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 1, 2, 1)
    sweep = {r["threshold"]: r for r in metrics.threshold_sweep(scored(spark), (0.5,)).collect()}
    r = sweep[0.5]
    assert (r["precision"], r["recall"]) == (pytest.approx(0.5), pytest.approx(2 / 3))
    assert r["f1"] == pytest.approx(4 / 7)


def test_auc_with_ties(spark):
    r = metrics.roc_auc(scored(spark)).collect()[0]
    assert (r["n_pos"], r["n_neg"]) == (3, 3) and r["auc"] == pytest.approx(11 / 18)
    a = metrics.approx_roc_auc(scored(spark)).collect()[0]
    assert a["auc"] == pytest.approx(11 / 18)


def test_auc_and_rates_with_one_class(spark):
    one = scored(spark, [(1, .2), (1, .8)])
    assert metrics.roc_auc(one).collect()[0]["auc"] is None
    assert metrics.roc_curve(one).count() == 0
    none_predicted = metrics.precision(scored(spark, [(1, .1), (0, .2)])).collect()[0]["precision"]
    assert none_predicted == 0.0


def test_roc_curve_drops_collinear_points(spark):
    pairs = [(1, .9), (1, .8), (0, .7), (0, .6), (1, .5)]
    pts = sorted((r["point"], r["threshold"]) for r in metrics.roc_curve(scored(spark, pairs)).collect())
    # Steps (negatives, positives) per score: .9 (0,1), .8 (0,1), .7 (1,0), .6 (1,0), .5 (0,1);
    # only .7 has equal steps into and out of it.
    assert pts == [(0, None), (1, .9), (2, .8), (3, .6), (4, .5)]
    collinear = [(1, .9), (1, .8), (1, .7), (0, .1)]
    kept = sorted(r["threshold"] for r in metrics.roc_curve(scored(spark, collinear)).collect() if r["point"] > 0)
    assert kept == [.1, .7, .9]


def test_roc_curve_matches_direct_definition(spark):
    import random
    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the scores fill several slices
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"])
                 for r in metrics.roc_curve(scored(spark, pairs)).collect())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    scores = sorted({s for _, s in pairs}, reverse=True)
    P = sum(y for y, _ in pairs)
    N = len(pairs) - P
    tps = [sum(1 for y, s in pairs if y == 1 and s >= t) for t in scores]
    fps = [sum(1 for y, s in pairs if y == 0 and s >= t) for t in scores]
    keep = [0] + [k for k in range(1, len(scores) - 1)
                  if not (fps[k] - fps[k - 1] == fps[k + 1] - fps[k] and tps[k] - tps[k - 1] == tps[k + 1] - tps[k])]
    keep.append(len(scores) - 1)
    want = [(0, None, 0.0, 0.0)] + [(i + 1, scores[k], fps[k] / N, tps[k] / P) for i, k in enumerate(keep)]
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_best_threshold_ties_to_lowest(spark):
    flat = scored(spark, [(1, .5), (0, .5)])
    best = metrics.best_threshold(metrics.threshold_sweep(flat)).collect()[0]
    assert best["threshold"] == 0.1
    zero = scored(spark, [(1, .05), (0, .01)])
    assert metrics.best_threshold(metrics.threshold_sweep(zero)).collect()[0]["threshold"] == 0.1


def test_running_sums_equal_direct(spark):
    df = spark.createDataFrame([("a", float(i), i % 3) for i in range(200)] + [("b", 5.0, 7)],
                               "g string, x double, v int")
    got = {(r["g"], r["x"]): r["cum_v"] for r in running.running_sums(df, "g", "x", ["v"], ranges=7).collect()}
    for i in range(200):
        assert got[("a", float(i))] == sum(j % 3 for j in range(i + 1))
    assert got[("b", 5.0)] == 7


def test_histogram_constant_class(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 5), (0, None)], "readmitted int, x int")
    rows = profiling.histogram_by_class(df, "x", "readmitted", 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[0]["bin_start"] == pytest.approx(4.5)
    assert rows[-1]["bin_end"] == pytest.approx(5.5)
    assert [r["n"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_box_stats_example(spark):
    df = spark.createDataFrame([(0, v) for v in (1, 2, 3, 10)], "readmitted int, v int")
    r = profiling.box_stats(df, "v").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 4.75, 1)


def test_correlation_constant_and_pairwise(spark):
    df = spark.createDataFrame([(2.0, 1.0, 7.0), (4.0, 2.0, 7.0), (None, 3.0, 7.0), (8.0, 4.0, 7.0)],
                               "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profiling.correlation_long(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(1.0) and r[("b", "a")] == pytest.approx(1.0)
    assert r[("a", "c")] is None and r[("c", "c")] is None and r[("a", "a")] == 1.0


def test_modes_codes_and_weights(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    modes = profiling.column_modes(df, ["v"]).collect()[0]
    assert (modes["mode"], modes["n"]) == ("a", 2)
    filled = features.impute_modes(df, profiling.column_modes(df, ["v"]))
    codes = features.fit_codes(filled, ["v"])
    coded = [r["v"] for r in features.encode(filled, codes, ["v"]).collect()]
    assert sorted(coded) == [0, 0, 0, 1, 1]
    labels = spark.createDataFrame([(0,), (0,), (0,), (1,)], "readmitted int")
    w = {r["readmitted"]: r["weight"] for r in features.balanced_weights(labels).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
    assert features.positive_weight(labels).collect()[0]["ratio"] == 3.0


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    means, devs = features.fit_scaler(df, "features", 2)
    out = [r["features_scaled"] for r in features.scale(df, means, devs).collect()]
    assert sorted(out) == [[-1.0, 0.0], [1.0, 0.0]]


def test_calibration_with_a_hot_score(spark):
    # Half the rows share one score; groups must still be exact rank cuts by (score, key).
    pairs = [(i % 2, 0.5) for i in range(50)] + [(i % 3 == 0, i / 100) for i in range(50)]
    df = scored(spark, [(int(y), s) for y, s in pairs])
    got = {r["decile"]: r for r in metrics.calibration_deciles(df).collect()}
    rows = sorted(((s, i, y) for i, (y, s) in enumerate(pairs)))
    for g in range(10):
        part = [r for k, r in enumerate(rows) if (10 * k) // len(rows) == g]
        assert got[g]["n"] == len(part)
        assert got[g]["observed_rate"] == pytest.approx(sum(int(y) for _, _, y in part) / len(part))
        assert got[g]["mean_score"] == pytest.approx(sum(s for s, _, _ in part) / len(part))


def test_approx_auc_falls_back_when_bound_is_loose(spark):
    # Made-up scores packed into a tiny span: with two ranges nearly every pair shares one.
    pairs = [(i % 2, 0.5 + i * 1e-9) for i in range(200)]
    df = scored(spark, pairs)
    exact = metrics.roc_auc(df).collect()[0]["auc"]
    assert metrics.approx_roc_auc(df, bins=2).collect()[0]["auc"] == pytest.approx(exact)


def test_all_missing_category_codes_as_constant(spark):
    df = spark.createDataFrame([("a", None), ("b", None), (None, None)], "x string, A1Cresult string")
    modes = profiling.column_modes(df, ["x", "A1Cresult"])
    filled = features.impute_modes(df, modes)
    codes = features.fit_codes(filled, ["x", "A1Cresult"])
    coded = features.encode(filled, codes, ["x", "A1Cresult"]).collect()
    assert sorted(r["x"] for r in coded) == [0, 0, 1] and {r["A1Cresult"] for r in coded} == {0}
