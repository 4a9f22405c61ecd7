"""Joins on keys that a large part of all rows may share."""

from pyspark.sql import functions as F

from wardstat.llm.joins import SPREAD, crowded_join


def test_crowded_join_repeats_only_the_keys_with_many_rows(spark):
    many = spark.createDataFrame([(None if i % 7 == 0 else 0 if i % 2 else i, i) for i in range(2000)], "k long, i long")
    few = spark.range(0, 1500).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    for how in ("inner", "left"):
        got, want = crowded_join(many, few, "k", by="i", how=how), many.join(few, "k", how)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_crowded_join_hardly_grows_the_side_that_it_repeats(spark):
    many = spark.range(0, 30_000).select((F.col("id") % 10_000).alias("k"), F.col("id").alias("i"))
    few = spark.range(0, 10_000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    joined = crowded_join(many, few, "k", by="i")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan()
    seen, todo = [], [plan]
    while todo:
        node = todo.pop()
        inner = [node.children().apply(i) for i in range(node.children().size())]
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            inner = [node.executedPlan()]
        elif "QueryStage" in name:
            inner = [node.plan()]
        if name == "Generate":
            seen.append(node.metrics().apply("numOutputRows").value())
        todo += inner
    assert seen and max(seen) <= 10_000 + 1_000 * SPREAD
