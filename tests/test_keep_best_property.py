"""keep_best equals a brute-force answer on generated rows, under any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardstat.operators.cleaning import keep_best

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),      # key, nulls included
                          st.integers(0, 5),                              # order 1 (lower is better)
                          st.one_of(st.none(), st.integers(0, 3)),        # order 2 (higher is better, null lowest)
                          st.sampled_from(["a", "b", "c"])),              # payload
                min_size=1, max_size=30)


def brute(rows):
    best = {}
    for key, o1, o2, p in rows:
        rank = (-o1, o2 is not None, o2 if o2 is not None else 0, p)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, o1, o2, p))
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_keep_best_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o1 int, o2 int, p string").repartition(parts)
    got = keep_best(df, "k", [-F.col("o1"), F.col("o2")]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute(rows)
