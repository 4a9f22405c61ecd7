"""Penalised logistic regression for many training sets at once.

Every step of Newton's method sums gradient and curvature over all rows of all
sets in one aggregate, so the number of jobs does not depend on the number of
sets.  Features are scaled inside, with means and deviations given per set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
#: The fit ends when no partial derivative exceeds this part of the total weight.
TOLERANCE = 1e-10
LINEAR_SCHEMA = "model string, place int, mean double, deviation double, coefficient double"


class Linear(NamedTuple):
    """What one regression learns from: its training set, class weights and scale of each feature."""

    source: str
    weights: tuple[float, float]
    means: list[float]
    deviations: list[float]


def feature_matrix(column: pa.Array, n_rows: int) -> np.ndarray:
    """Equally long arrays of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, -1)


def sums_at(rows: DataFrame, plan: dict[str, Linear], at: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Loss, gradient and curvature of each regression at ``at``, without the penalty, as one array."""
    def partial(batches):
        sums = {}
        for batch in batches:
            source = np.array(batch.column(0).to_pylist(), dtype=object)
            label, values = batch.column(1).to_numpy(), feature_matrix(batch.column(2), batch.num_rows)
            for name, how in plan.items():
                mine = source == how.source
                if name in at and mine.any():
                    x = np.column_stack([(values[mine] - how.means) / how.deviations, np.ones(mine.sum())])
                    weight = np.where(label[mine] == 1, how.weights[1], how.weights[0])
                    margin = x @ at[name]
                    chance = 1 / (1 + np.exp(-margin))
                    loss = (weight * np.logaddexp(0, np.where(label[mine] == 1, -margin, margin))).sum()
                    slope = x.T @ (weight * (chance - label[mine]))
                    bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x
                    sums[name] = sums.get(name, 0) + np.concatenate([[loss], slope, bend.ravel()])
        for name, value in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([value.tolist()])], ["model", "sums"])

    parts = rows.select("source", "label", "features").mapInArrow(partial, "model string, sums array<double>")
    total = (parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total"))
             .groupBy("model").agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("sums")))
    return {r["model"]: np.array(r["sums"]) for r in total.collect()}  # one row per regression


def fit_linear(rows: DataFrame, plan: dict[str, Linear], c: float = 1.0) -> DataFrame:
    """Minimise ``0.5 |b|^2 + c * sum of weighted log losses`` for every regression of ``plan``.

    ``rows`` has ``source``, ``label`` (0 or 1) and ``features`` without nulls.  The
    result has one row per coefficient, in order of the features; the last
    ``place`` holds the intercept, which is not penalised.
    """
    width = {name: len(how.means) for name, how in plan.items()}
    penalised = {name: np.append(np.ones(n), 0.0) for name, n in width.items()}
    best, step = {}, {}
    at = {name: np.zeros(n + 1) for name, n in width.items()}
    rows = rows.select("source", "label", "features").persist()
    for _ in range(MAX_STEPS):
        if not at:
            break
        for name, sums in sums_at(rows, plan, at).items():
            b, n = at.pop(name), width[name] + 1
            loss = c * sums[0] + 0.5 * (penalised[name] * b * b).sum()
            if name in best and loss > best[name][0] * (1 + 1e-12):  # too far: go half the way
                step[name] = step[name] / 2
            else:
                slope = c * sums[1:n + 1] + penalised[name] * b
                bend = c * sums[n + 1:].reshape(n, n) + np.diag(penalised[name])
                best[name], step[name] = (loss, b), -np.linalg.lstsq(bend, slope, rcond=None)[0]
                if np.abs(slope).max() <= TOLERANCE * max(loss, 1.0):
                    continue
            if np.abs(step[name]).max() > 1e-13:
                at[name] = best[name][1] + step[name]
    rows.unpersist()
    table = [(name, place, *([how.means[place], how.deviations[place]] if place < width[name] else [0.0, 1.0]), float(value))
             for name, how in plan.items() if name in best for place, value in enumerate(best[name][1])]
    return rows.sparkSession.createDataFrame(table, LINEAR_SCHEMA)


def linear_scores(rows: DataFrame, linear: DataFrame, keep) -> DataFrame:
    """``keep`` columns, ``model`` and ``score``, the chance of label 1 under the regression that column ``model`` names."""
    found = {}
    for r in linear.orderBy("place").collect():  # one row per coefficient
        found.setdefault(r["model"], []).append((r["mean"], r["deviation"], r["coefficient"]))
    tables = {name: np.array(values).T for name, values in found.items()}
    schema = rows.select(*keep, "model").withColumn("score", F.lit(0.0)).schema

    def work(batches):
        for batch in batches:
            name, x = np.array(batch.column(len(keep)).to_pylist(), dtype=object), feature_matrix(batch.columns[-1], batch.num_rows)
            score = np.zeros(len(x))
            for one in set(name):
                mean, deviation, b = tables[one]
                mine = name == one
                score[mine] = 1 / (1 + np.exp(-((x[mine] - mean[:-1]) / deviation[:-1] @ b[:-1] + b[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], schema.names)

    return rows.select(*keep, "model", "features").mapInArrow(work, schema)
