"""Tree ensembles: the same trees by task and by level, against a plain search for the best split, and learnt signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.operators import trees
from wardstat.operators.models import mean_importances
from wardstat.operators.trees import Ensemble, Tree, fit_trees, histograms, lighter, tree_scores, with_siblings


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows of two training sets: label 1 is likelier for a large first feature and a small second one."""
    random = np.random.default_rng(5)
    found = []
    for i in range(1200):
        x = [float(random.integers(0, 40)), float(random.integers(0, 9)), float(random.normal()), 1.0]
        found.append(("one" if i % 3 else "two", i - 600, int(random.random() < 0.1 + 0.7 * (x[0] > 25 and x[1] < 5)), x))
    return spark.createDataFrame(found, "source string, key long, label int, features array<double>").persist()


BOOSTED = Ensemble("one", True, 18, 3, 3, (1.0, 2.0), 1.0, 0.1, 0.8, 1.0)
FOREST = Ensemble("two", False, 3, 4, 2, (1.0, 1.5), 5)


def _table(trees):
    return sorted(tuple(r) for r in trees.collect())


def test_trees_do_not_depend_on_where_sums_are_taken(spark, rows):
    plan = {"a": BOOSTED, "b": BOOSTED._replace(source="two", depth=2), "c": FOREST}
    in_tasks = _table(fit_trees(rows, plan))
    assert {r[0] for r in in_tasks} == {"a", "b", "c"} and len({r[1] for r in in_tasks if r[0] == "a"}) == 18
    assert _table(fit_trees(rows.repartition(5), plan, local_rows=0)) == in_tasks


def test_first_split_is_the_best_one(spark, rows):
    how = BOOSTED._replace(trees=1, features=4, rows=1.0)
    root = next(r for r in fit_trees(rows, {"a": how}).collect() if r["node"] == 1)
    data = [(r["label"], r["features"]) for r in rows.where("source = 'one'").collect()]
    y, x = np.array([d[0] for d in data]), np.array([d[1] for d in data])
    weight = np.where(y == 1, 2.0, 1.0)
    slope, bend = weight * (y - 0.5), weight * 0.25

    def strength(mine):
        return slope[mine].sum() ** 2 / (bend[mine].sum() + 1.0)

    gains = {(j, cut): strength(x[:, j] <= cut) + strength(x[:, j] > cut) - strength(x[:, j] < np.inf)
             for j in (0, 1) for cut in np.unique(x[:, j])[:-1]}
    assert (root["feature"], root["threshold"]) == max(gains, key=gains.get)
    assert root["gain"] == pytest.approx(max(gains.values()), rel=1e-4)
    assert root["weight"] == weight.sum()


def test_ensembles_learn_the_signal(spark, rows):
    trees = fit_trees(rows, {"a": BOOSTED._replace(trees=60), "c": FOREST._replace(source="one", trees=30)})
    held = rows.where("source = 'two'")
    for name, boosted in (("a", True), ("c", False)):
        found = tree_scores(held.withColumn("model", F.lit(name)), trees, boosted, ["key", "label"]).collect()
        assert all(0 <= r["score"] <= 1 for r in found) and len(found) == held.count()
        ones, zeros = ([r["score"] for r in found if r["label"] == y] for y in (1, 0))
        assert np.mean([a > b for a in ones for b in zeros]) > 0.7


def test_scoring_leaves_trees_with_the_tasks(spark, rows, monkeypatch):
    fitted = fit_trees(rows, {"a": BOOSTED, "c": FOREST})
    held = rows.withColumn("model", F.when(F.col("source") == "one", "a").otherwise("c")).where("model = 'c'")
    whole = sorted(tree_scores(held, fitted, False, ["key"]).collect())
    assert len(whole) == held.count()
    monkeypatch.setattr(trees, "SCORED_ROWS", 50)
    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(rows), name, None)
    parts = tree_scores(held, fitted, False, ["key"])
    monkeypatch.undo()
    assert sorted(parts.collect()) == whole


def test_empty_training_set_gives_no_trees(spark, rows):
    assert fit_trees(rows.limit(0), {"a": BOOSTED}).count() == 0


def test_sums_of_a_node_follow_from_its_sibling():
    random = np.random.default_rng(3)
    x, found = random.integers(0, 9, (200, 3)).astype(np.uint8), random.integers(0, 50, (3, 200)) / 8
    at, chosen, nodes = random.choice([4, 5, 6, 7], 200, p=[0.1, 0.4, 0.3, 0.2]), np.array([[0, 2]] * 4), np.arange(4, 8)
    whole = histograms(x, found, at, nodes, chosen)
    tree = Tree(3)
    tree.sums[:, nodes] = whole[:, :, 0].sum(axis=2)
    summed, parents = lighter(tree, nodes), np.array([2, 3])
    assert len(summed) == 2
    above = parents, histograms(x, found, at // 2, parents, chosen[:2])
    assert (with_siblings(histograms(x, found, at, summed, chosen[:2]), summed, nodes, above) == whole).all()


def test_statistics_are_made_only_for_rows_that_are_summed(monkeypatch):
    random = np.random.default_rng(4)
    x, key, label, margin = random.integers(0, 9, (300, 4)).astype(np.uint8), np.arange(300), random.integers(0, 2, 300), np.zeros(300)
    tree, made, statistics = Tree(3), [], trees.statistics
    tree.feature[1], tree.cut[1], tree.height = 2, 5, 1
    monkeypatch.setattr(trees, "statistics", lambda how, number, key, *rest: made.append(len(key)) or statistics(how, number, key, *rest))
    sums = trees.sums_over(BOOSTED, 0, tree, np.array([3]), key, label, x, margin)
    assert made == [(x[:, 2] > 5).sum()]
    taken, found = statistics(BOOSTED, 0, key, label, margin)
    at = 2 + (x[taken, 2] > 5)
    assert (sums == histograms(x[taken], found, at, np.array([3]), trees.candidates(BOOSTED, 0, np.array([3]), 4))).all()


def test_importances_do_not_depend_on_the_order_of_nodes(spark):
    nodes = [(t, n, n % 3, 0.1 * (t + 1) / n) for t in range(40) for n in range(1, 16)]
    schema, names = "tree int, node int, feature int, gain double", ["a", "b", "c"]
    found = [mean_importances(spark.createDataFrame(rows, schema), names) for rows in (nodes, nodes[::-1])]
    assert found[0] == found[1]
