"""Approximate profiles stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from sqlcheck import data_dir, run_sql
from wardstat.plans import profile


def test_approx_distinct_patients_within_three_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["year"]: r for r in profile.approx_distinct_patients(spark, folder).collect()}
    exact = run_sql("SELECT year(admitted_at) AS year, count(*) AS n_rows, count(DISTINCT patient_nbr) AS n "
                    "FROM encounters GROUP BY 1", folder)
    assert set(got) == set(int(y) for y in exact["year"])
    for _, row in exact.iterrows():
        g = got[int(row["year"])]
        assert g["n_rows"] == row["n_rows"]
        assert abs(g["n_patients"] - row["n"]) <= 0.03 * row["n"]


def test_approx_box_stats_rank_error(spark):
    folder = data_dir("sf0.01")
    cohort = profile.cohort(spark, folder)
    for r in profile.approx_box_stats(spark, folder).collect():
        vals = sorted(x[0] for x in cohort.where(F.col("readmitted") == r["readmitted"])
                      .where(F.col("number_inpatient").isNotNull()).select("number_inpatient").collect())
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1
