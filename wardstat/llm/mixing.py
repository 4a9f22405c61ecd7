"""Mixing sources to target weights along a training run.

A mix takes as many words from each source as its weight asks for, repeating
small sources up to a limit, and orders the documents by training position.
Weights may change during training: a source's schedule gives its relative
weight at evenly spaced moments.  The integral of the schedule is the
source's demand for words up to a moment; inverting it gives the moment at
which each document is due.

Documents of a source follow each other in the order of a seeded hash, so a
rerun gives the same mix.  Running totals are taken per range of that hash,
never over a whole source in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.quality import words_of
from wardstat.llm.storage import saved
from wardstat.operators.running import running_sums
from wardstat.sources.tables import read_table

MAX_REPEATS = 3


def share_out(sources: DataFrame, total: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: ``total`` words shared out by ``weight``, none above its limit.

    ``sources`` has a row per source with ``source_size`` and ``weight``.  A
    share stops at ``max_repeats`` times the source's size; what is over goes
    to the other sources by weight, until none is above its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    per_weight, full = 0.0, F.lit(False)
    while True:
        spent, weight, n_full = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if not weight:
            break
        per_weight = (total - spent) / weight
        # A full source stays full: giving its excess away only raises the others' shares.
        full = F.col("weight") * F.lit(per_weight) > limit
        if sources.agg(F.count_if(full)).first()[0] == n_full:
            break
    return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(per_weight)))


def due(share, start, end):
    """The moment (0 to 1) by which ``share`` of a source's words is due.

    The source's weight runs linearly from ``start`` to ``end``, so its demand
    up to a moment t is ``start * t + (end - start) * t^2 / 2``; this is the
    inverse.
    """
    area = share * (start + end) / 2
    return F.coalesce(F.try_divide(2 * area, start + F.sqrt(F.greatest(
        start * start + 2 * (end - start) * area, F.lit(0.0)))), F.lit(0.0))


def assign_positions(sized: DataFrame, sources: DataFrame, key: str = "doc_id",
                     max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """Add to each document the moments of training at which the mix uses it.

    ``sized`` has ``key``, ``source`` and ``size``; ``sources`` a row per
    source with ``source``, ``source_size``, ``target`` and the relative
    weights ``start_weight`` and ``end_weight`` between which it moves.
    ``positions`` holds one moment between 0 and 1 for each use, at most
    ``max_repeats``, and is empty for documents left out.  Documents stay
    whole, so a source's words miss its target by half a document at most.  A
    null source is a source of its own.  Keys are distinct and not null.
    """
    ordered = sized.select(key, "size", F.col("source").isNull().alias("_none"),
                           F.coalesce("source", F.lit("")).alias("_name"),
                           F.xxhash64(F.lit(seed), F.col(key)).alias("_order"))
    placed = (running_sums(ordered, ["_none", "_name"], "_order", ["size"], tiebreak=[key])
              .withColumn("_middle", F.col("cum_size") - F.col("size") / 2))
    recipe = sources.select(
        F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_name"), "source",
        "source_size", "target", "start_weight", "end_weight",
        F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).alias("_rounds"))
    once_more = F.col("_middle") < F.col("target") - F.col("_rounds") * F.col("source_size")
    uses = F.least(F.lit(max_repeats), F.col("_rounds") + once_more.cast("int")).cast("int")
    every_use = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: due(
        F.least(F.coalesce(F.try_divide(n * F.col("source_size") + F.col("_middle"), F.col("target")),
                           F.lit(0.0)), F.lit(1.0)),
        F.col("start_weight"), F.col("end_weight")))
    return (placed.join(recipe, ["_none", "_name"])
            .select(key, "source", "size", "source_size", "target",
                    F.slice(every_use, F.lit(1), uses).alias("positions")))


def in_training_order(docs: DataFrame, placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each use, sorted by training position over all files."""
    moments = placed.select(key, F.explode("positions").alias("_position"))
    return docs.join(moments, key).orderBy("_position", key).select(*docs.columns)


def sized_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``source`` and ``size`` in words of each document, as a written table."""
    return saved(docs.select(key, "source", F.size(words_of(F.col("text"))).cast("long").alias("size")))


def standard_recipe(sized: DataFrame) -> DataFrame:
    """Sources with the standard weights and a target that adds up to all words.

    In the order of their names, null last, sources weigh 5, 2, 1 and so on
    again.  The heaviest grow in weight during training, the lightest fade.
    There is one row per source, which is what a recipe lists.
    """
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), turn + 1)
    weighted = saved(sources.select(
        "source", "source_size", pick([5.0, 2.0, 1.0]).alias("weight"),
        pick([0.5, 1.0, 1.5]).alias("start_weight"), pick([1.5, 1.0, 0.5]).alias("end_weight")))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    return share_out(weighted, float(total))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, sorted by the moment of its first use."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    placed = assign_positions(sized, standard_recipe(sized))
    return (placed.withColumn("taken", F.size("positions") * F.col("size"))
            .withColumn("first_position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", "taken", "first_position", "positions")
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
