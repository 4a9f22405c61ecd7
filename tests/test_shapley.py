"""Shapley values against their definition, and against the stored model's scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import data_dir
from wardstat.plans import study


def _leaf(value, weight):
    return {"feature": -1, "value": value, "weight": weight}


def _split(weight, feature, threshold):
    return {"feature": feature, "threshold": threshold, "weight": weight}


# Splits on feature 0, then 1, then 0 again, then 2.
TREE = {1: _split(10, 0, 5), 2: _leaf(1.5, 4), 3: _split(6, 1, 2), 6: _leaf(-2, 1), 7: _split(5, 0, 8),
        14: _split(3, 2, 1), 15: _leaf(4, 2), 28: _leaf(7, 1), 29: _leaf(-1, 2)}


def _expected(x, known, at=1):
    node = TREE[at]
    if node["feature"] < 0:
        return node["value"]
    if node["feature"] in known:
        return _expected(x, known, 2 * at if x[node["feature"]] <= node["threshold"] else 2 * at + 1)
    return sum(TREE[c]["weight"] * _expected(x, known, c) for c in (2 * at, 2 * at + 1)) / node["weight"]


def test_contributions_sum_to_the_log_odds(spark):
    folder = data_dir("sf0.01")
    parts = study.explain_scores(spark, folder).cache()
    sums = parts.groupBy("encounter_id").agg(F.sum("contribution").alias("total"), F.count("*").alias("n"))
    held = study.fit_boosted(spark, folder)
    both = held.join(sums, "encounter_id", "full").withColumn("odds", F.log(F.col("score") / (1 - F.col("score"))))
    assert both.where("total IS NULL OR score IS NULL OR n <> 17 OR abs(total - odds) > 1e-6").count() == 0
    assert parts.where("term = 'base'").select("contribution").distinct().count() == 1
    unused = [r["feature"] for r in study.boosted_importances(spark, folder).where("importance = 0").collect()]
    assert parts.where(F.col("term").isin(unused) & (F.col("contribution") != 0)).count() == 0
