"""Model input jobs: reference SQL where exact, laws where membership is open."""

import math

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, data_dir
from wardstat.operators.profiling import split_quotas
from wardstat.operators.sampling import stratified_folds, stratified_split
from wardstat.plans import model_input as mi

CASES = [
    (mi.impute_modes, mi.IMPUTE_MODES_SQL),
    (mi.label_encode, mi.LABEL_ENCODE_SQL),
    (mi.assemble_features, mi.ASSEMBLE_FEATURES_SQL),
    (mi.balanced_weights, mi.BALANCED_WEIGHTS_SQL),
    (mi.positive_weight, mi.POSITIVE_WEIGHT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_split_quotas_largest_remainder():
    assert split_quotas({0: 3, 1: 1}, 0.2) == {0: 1, 1: 0}
    q = split_quotas({0: 9491, 1: 1009}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 10500) and q == {0: 1898, 1: 202}


def test_split_and_folds_laws(spark):
    folder = data_dir("sf0.01")
    table = mi.prepare_model_input(spark, folder).cache()
    counts = {(r["split"], r["label"]): r["count"] for r in table.groupBy("split", "label").count().collect()}
    total = {c: counts.get(("train", c), 0) + counts.get(("test", c), 0) for c in (0, 1)}
    quotas = split_quotas(total, 0.2)
    assert {c: counts.get(("test", c), 0) for c in (0, 1)} == quotas
    folds = table.where("split = 'train'").groupBy("label", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == c]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert table.where("split = 'test'").where(F.col("fold").isNotNull() | F.col("weight").isNotNull()).count() == 0
    # Scaled training features have mean 0 and population deviation 1 per position.
    stats = table.where("split = 'train'").select(
        *[F.avg(F.col("features_scaled")[j]).alias(f"m{j}") for j in range(16)],
        *[F.stddev_pop(F.col("features_scaled")[j]).alias(f"s{j}") for j in range(16)]).collect()[0]
    for j in range(16):
        assert abs(stats[f"m{j}"]) < 1e-9
        assert abs(stats[f"s{j}"] - 1) < 1e-9 or abs(stats[f"s{j}"]) < 1e-12


def test_split_independent_of_partitioning(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "encounter_id long, readmitted int")
    a = stratified_split(df).select("encounter_id", "split")
    b = stratified_split(df.repartition(13).orderBy(F.rand(3))).select("encounter_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fa = stratified_folds(df).select("encounter_id", "fold")
    fb = stratified_folds(df.repartition(5)).select("encounter_id", "fold")
    assert fa.exceptAll(fb).count() == 0
    # Folds are drawn apart from the split: test rows spread over all folds.
    joined = a.join(fa, "encounter_id").where("split = 'test'").select("fold").distinct().count()
    assert joined == 5
