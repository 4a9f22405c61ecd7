"""The study's three models, fitted on one or many training sets in the same jobs.

Training rows have ``source`` (the name of their training set), ``encounter_id``,
``label`` and ``features``; rows with a null feature count for class weights and
scaling but are left out of fitting and scoring.  All of these come from each
set's own rows.  Fitted models are two small tables, ``trees`` and ``linear``.
"""

from __future__ import annotations

import dataclasses
from math import fsum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wardstat.operators.logistic import Linear, fit_linear, linear_scores
from wardstat.operators.trees import Ensemble, fit_trees, tree_scores
from wardstat.spec import StudySpec

MODEL_NAMES = ("logistic", "forest", "boosted")


class Candidate(NamedTuple):
    """One model to fit on every training set; ``depth`` replaces the depth of the settings."""

    model: str
    depth: int | None = None

    def on(self, source) -> str:
        return f"{self.model}/{self.depth or ''}/{source}"


@dataclasses.dataclass(frozen=True)
class Fitted:
    """Fitted models, named by candidate and training set."""

    trees: DataFrame
    linear: DataFrame


def complete_rows(df: DataFrame, col: str = "features") -> DataFrame:
    """Rows whose feature array has no null element."""
    return df.where(F.forall(F.col(col), lambda x: x.isNotNull()))


def fit(rows: DataFrame, candidates, spec: StudySpec = StudySpec()) -> Fitted:
    """Fit every candidate on every training set that holds both labels."""
    rows = rows.select("source", F.col("encounter_id").alias("key"), "label", "features").persist()
    width = len(spec.features)
    scale = [stat for j in range(width) for stat in (
        F.avg(F.col("features")[j]).alias(f"m{j}"), F.stddev_pop(F.col("features")[j]).alias(f"s{j}"))]
    sets = rows.groupBy("source").agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"), *scale)
    linear, trees = {}, {}
    for r in sets.where("n0 > 0 AND n1 > 0").collect():  # one row per training set
        source, n = r["source"], r["n0"] + r["n1"]
        balanced = n / (2 * r["n0"]), n / (2 * r["n1"])
        for one in candidates:
            if one.model == "logistic":
                linear[one.on(source)] = Linear(source, balanced, [r[f"m{j}"] for j in range(width)],
                                                [r[f"s{j}"] or 1.0 for j in range(width)])
            elif one.model == "forest":
                trees[one.on(source)] = Ensemble(
                    source, False, spec.forest_trees, one.depth or spec.forest_depth, spec.forest_features_per_split,
                    balanced, spec.forest_min_leaf, seed=spec.seed)
            else:
                trees[one.on(source)] = Ensemble(
                    source, True, spec.boost_rounds, one.depth or spec.boost_depth, int(spec.boost_feature_fraction * width),
                    (1.0, r["n0"] / r["n1"]), spec.boost_min_curvature, spec.boost_rate, spec.boost_row_fraction,
                    spec.boost_penalty, spec.seed)
    complete = complete_rows(rows)
    fitted = Fitted(fit_trees(complete, trees, spec.local_rows), fit_linear(complete, linear, spec.logistic_c))
    rows.unpersist()
    return fitted


def score(fitted: Fitted, rows: DataFrame, candidate: Candidate, keep=("encounter_id", "label")) -> DataFrame:
    """``keep`` columns and ``score``, the chance of label 1 under the model fitted on the set that ``source`` names."""
    name = F.concat(F.lit(candidate.on("")), F.col("source"))
    rows = complete_rows(rows).withColumn("model", name)
    if candidate.model == "logistic":
        return linear_scores(rows, fitted.linear, keep).drop("model")
    trees = fitted.trees.where(F.col("model").startswith(candidate.on("")))
    return tree_scores(rows, trees, candidate.model == "boosted", keep).drop("model")


def importances(trees: DataFrame, names) -> list[tuple[str, float]]:
    """``(feature, share)`` pairs of one ensemble: each feature's part of the gain of all its splits."""
    found = trees.where("feature >= 0").groupBy("feature").agg(F.collect_list("gain")).collect()
    gains = {feature: fsum(values) for feature, values in found}  # exact, whatever the order
    total = fsum(gains.values())
    return [(name, gains.get(j, 0.0) / total if total else 0.0) for j, name in enumerate(names)]


def mean_importances(trees: DataFrame, names) -> list[tuple[str, float]]:
    """``(feature, share)`` pairs of a forest: the mean of each tree's shares, over the trees that split."""
    # Exact sums: the shares do not depend on the order in which nodes are read.
    gains = F.collect_list("gain").alias("gains")
    by_tree, parts = {}, {}
    for r in trees.where("feature >= 0").groupBy("tree", "feature").agg(gains).toLocalIterator():
        by_tree.setdefault(r["tree"], {})[r["feature"]] = fsum(r["gains"])
    for tree in by_tree.values():
        total = fsum(tree.values())
        for feature, gain in tree.items():
            parts.setdefault(feature, []).append(gain / total)
    shares = {feature: fsum(values) for feature, values in parts.items()}
    n = fsum(shares.values())
    return [(name, shares.get(j, 0.0) / n if n else 0.0) for j, name in enumerate(names)]


def pairs_frame(spark, pairs, names=("feature", "importance")) -> DataFrame:
    schema = StructType([StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return spark.createDataFrame([(a, float(b)) for a, b in pairs], schema)


def logistic_gradient(df: DataFrame, beta, b0: float, c: float = 1.0, features: str = "features_scaled",
                      weight: str = "weight") -> list[float]:
    """Gradient of ``0.5|beta|^2 + C sum_i w_i log(1 + exp(-t_i (beta.x_i + b0)))`` at ``(beta, b0)``.

    One aggregate over the complete rows; the last entry is the intercept's.
    Used to check that a fit reached the optimum.
    """
    rows = df.where(F.forall(F.col(features), lambda x: x.isNotNull()))
    b = F.array(*[F.lit(float(v)) for v in beta])
    margin = F.aggregate(F.zip_with(F.col(features), b, lambda x, y: x * y), F.lit(0.0),
                         lambda acc, v: acc + v) + F.lit(float(b0))
    t = F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    common = F.col(weight) * (-t) / (1.0 + F.exp(t * margin))
    sums = rows.agg(*[F.sum(common * F.col(features)[j]).alias(f"g{j}") for j in range(len(beta))],
                    F.sum(common).alias("intercept")).collect()[0]
    return [float(beta[j]) + c * (sums[f"g{j}"] or 0.0) for j in range(len(beta))] + [c * (sums["intercept"] or 0.0)]
