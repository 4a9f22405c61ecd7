"""Exact, repeatable stratified splits and folds.

Rows of each class are ranked by a seeded hash of their key (then the key),
and the rank decides membership, so the assignment is a pure function of the
keys and the seed: the same under any row order, partitioning or rerun.
Ranks come from range-split running counts, so no class is ever gathered
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.profiling import split_quotas
from wardstat.operators.running import running_sums


def seeded_rank(df: DataFrame, label: str, key: str, seed: int, salt: str) -> DataFrame:
    """Add ``_rank``: 1-based position of the row within its class by ``xxhash64(seed, salt, key)``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))
    ranked = running_sums(df.withColumn("_h", h).withColumn("_one", F.lit(1)), label, "_h", ["_one"],
                          tiebreak=[key])
    return ranked.withColumnRenamed("cum__one", "_rank").drop("_h", "_one")


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, label: str = "readmitted", key: str = "encounter_id",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test counts.

    ``n_test = ceil(test_fraction * n)``, shared out by largest remainder as
    in :func:`wardstat.operators.profiling.split_quotas`.
    """
    quotas = split_quotas(class_counts(df, label), test_fraction)
    quota = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = seeded_rank(df, label, key, seed, "split")
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, label: str = "readmitted", key: str = "encounter_id",
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1; within each class fold sizes differ by at most one.

    Classes continue the round-robin where the previous class stopped, so
    fold totals differ by at most one as well as per class.  The hash salt
    differs from the split's, so folds are drawn independently of it.
    """
    counts = class_counts(df, label)
    offset, start = {}, 0
    for c in sorted(counts):
        offset[c] = start % k
        start += counts[c]
    off = F.lit(0)
    for c, o in offset.items():
        off = F.when(F.col(label) == F.lit(c), F.lit(o)).otherwise(off)
    ranked = seeded_rank(df, label, key, seed, "fold")
    return ranked.withColumn("fold", ((off + F.col("_rank") - 1) % k).cast("int")).drop("_rank")
