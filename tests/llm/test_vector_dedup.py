"""Vector groups against all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sqlcheck import data_dir

from wardstat.llm import vector_dedup


def check(vectors, rows, similarity=0.93):
    """``vectors``: (id, list, label) rows."""
    good = [(k, np.array(v, dtype=float), c) for k, v, c in vectors
            if c is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, least = {k: 0 for k, _, _ in vectors}, {k: k for k, _, _ in vectors}
    for label in {(c, len(v)) for _, v, c in good}:
        own = [(k, v / np.linalg.norm(v)) for k, v, c in good if (c, len(v)) == label]
        ids, unit = np.array([k for k, _ in own]), np.array([v for _, v in own])
        near = unit @ unit.T >= similarity
        group = ids.copy()
        while True:
            new = np.where(near, group, 1 << 60).min(axis=1)
            if (new == group).all():
                break
            group = new
        for k, n, g in zip(ids.tolist(), near.sum(axis=1).tolist(), group.tolist()):
            links[k], least[k] = n - 1, g
    assert len(rows) == len(vectors)
    for r in rows:
        assert (r.n_links, r.component_id, r.kept) == (links[r.vec_id], least[r.vec_id], least[r.vec_id] == r.vec_id), r
    return sum(links.values())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_embeddings(spark, scale):
    folder = data_dir(scale)
    vectors = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    check(vectors, vector_dedup.group_embeddings(spark, folder).collect())
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    assert check(vectors, vector_dedup.near_vector_groups(table, similarity=0.45).collect(), 0.45)


def test_large_near_group_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("wardstat.llm.blocks.BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    center = rng.standard_normal(16)
    near = [(k, (center + 0.3 * rng.standard_normal(16)).astype(np.float32).tolist(), k % 2) for k in range(900)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [1.0] * 15, [1e-30] * 16,
           [1e-30] * 16, [3e38] * 16, [1.0] * 16, [1.0] * 8]
    vectors = near + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, near[0][1], None), (2001, near[0][1], 0)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    check(vectors, vector_dedup.near_vector_groups(df).collect())
    assert vector_dedup.near_vector_groups(df.limit(0)).count() == 0


def test_labels_of_any_type(spark):
    rows = [(1, "a", [1.0, 0.0]), (2, "a", [1.0, 0.1]), (3, "b", [1.0, 0.0]), (4, None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>")
    assert {r.vec_id: r.component_id for r in vector_dedup.near_vector_groups(df).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    numbers = df.withColumn("label", F.when(F.col("vec_id") == 1, 1.2).otherwise(1.7))
    assert {r.vec_id: r.component_id for r in vector_dedup.near_vector_groups(numbers).collect()} == {1: 1, 2: 2, 3: 2, 4: 2}
