"""Running totals over slices, box statistics and codes against plain computations, with nulls, ties and crowded values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.operators.features import fit_codes
from wardstat.operators.ordered import sliced, with_earlier
from wardstat.operators.profiling import box_stats


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_of_earlier_rows(spark, many_slices):
    rng = random.Random(3)
    rows = [(g, i / 1e6 if i % 5 else i * 1e3, rng.randint(0, 9)) for i in range(300) for g in ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double, v int")
    placed = sliced(df, ["g"], F.desc("x"))
    assert placed.select("_slice").distinct().count() > 4
    got = with_earlier(placed, ["g"], F.desc("x"), before=F.col("v"), place=F.lit(1)).collect()
    assert len(got) == len(rows)
    for r in got:
        above = [v for g, x, v in rows if g == r["g"] and x > r["x"]]
        assert (r["before"], r["place"]) == (sum(above), len(above))


def test_box_stats_of_crowded_values(spark, many_slices):
    rng = random.Random(4)
    rows = [(g, rng.choice([0, 0, 0, 1, 1, 2, 3, 50, None])) for g in (0, 0, 0, 1) for _ in range(101)] + [(7, 4)]
    got = {r["g"]: r for r in box_stats(spark.createDataFrame(rows, "g int, x int"), "x", "g").collect()}
    assert set(got) == {0, 1, 7}
    for g, r in got.items():
        x = np.array([v for h, v in rows if h == g and v is not None], dtype=float)
        q1, median, q3 = np.quantile(x, [.25, .5, .75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, median, q3))
        assert r["n_outliers"] == ((x < low) | (x > high)).sum()
        assert r["whisker_high"] == max(q3, x[x <= high].max()) and r["whisker_low"] == min(q1, x[x >= low].min())


def test_codes_follow_code_points(spark, many_slices):
    words = ["b", "a", "B", "é", "z", "", " a", "𝒳", None, "a"]
    df = spark.createDataFrame([(w, "same") for w in words], "w string, s string")
    got = {(r["column_name"], r["value"]): r["code"] for r in fit_codes(df, ["w", "s"]).collect()}
    assert got == {**{("w", w): i for i, w in enumerate(sorted({w for w in words if w is not None}))}, ("s", "same"): 0}
