"""Vector search against all inner products: scattered and clustered vectors, copies, ties and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import vector_search as v

SCHEMA = "vec_id long, embedding array<float>, score string"


def _check(spark, vectors, k=20):
    """Share of the true neighbours found; scores, ranks and order must be right for those that are."""
    df = spark.createDataFrame([(i, x, "other") for i, x in vectors], SCHEMA).repartition(3)
    found = {}
    for r in v.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=k).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    good = {i: np.array(x, dtype=np.float32).astype(float) for i, x in vectors
            if i is not None and x is not None and None not in x and np.isfinite(x).all() and any(x)}
    ids, x = np.array(list(good)), np.array(list(good.values()))
    assert set(found) == {i for i in good if i % 20 == 0}
    hits = total = 0
    for i, got in found.items():
        scores = (x * good[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, len(order) + 1))
        assert [(-s, j) for _, j, s in got] == sorted((-s, j) for _, j, s in got)
        assert all(s == pytest.approx((good[j] * good[i]).sum(), abs=1e-12) for _, j, s in got)
        hits += len({j for _, j, _ in got} & set(ids[order].tolist()))
        total += len(order)
    return hits / total


def test_scattered_vectors_of_any_length(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal((1500, 12)) * random.uniform(0.2, 3, (1500, 1))
    odd = [(2000, None), (2001, [0.0] * 12), (2020, [float("nan")] * 12), (2040, [None] + [1.0] * 11), (None, [1.0] * 12)]
    assert _check(spark, [*enumerate(x.tolist()), *odd]) >= 0.9


def test_clusters_need_no_ascent_to_the_root(spark, monkeypatch):
    random = np.random.default_rng(2)
    centres = random.standard_normal((60, 16))
    x = np.repeat(centres, 40, axis=0) + 0.05 * random.standard_normal((2400, 16))
    x = random.permutation(x / np.linalg.norm(x, axis=1, keepdims=True))
    asked = []
    root = v.at_root
    monkeypatch.setattr(v, "at_root", lambda points, queries, *a: asked.append(queries.count()) or root(points, queries, *a))
    assert _check(spark, list(enumerate(x.tolist()))) >= 0.9
    assert sum(asked) < 60  # of 120 queries


def test_copies_and_ties(spark):
    x = [[1.0, 0.0, 0.5]] * 90 + [[0.0, 1.0, 0.0], [2.0, 0.0, 0.5]] * 5
    assert _check(spark, list(enumerate(x))) == 1.0


def test_few_vectors_and_none(spark):
    assert _check(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (40, [0.5, 0.5])]) == 1.0
    assert v.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
