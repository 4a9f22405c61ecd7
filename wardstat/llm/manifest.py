"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are leaves, in order of their key within each group.  Every two successive
nodes become the hash of both, and a last one alone the hash of itself, until
one node per group is left; the groups' nodes give the root in the same way.

Leaves are appended to aligned blocks, one after the other.  A block keeps its
open subtrees, each with the witnesses of its leaves so far; when two subtrees
complete each other, both get the other's hash as the next part of their
witnesses.  The roots of the blocks are then appended as leaves one level up,
so a group of any size takes a few rounds and no task sees more than a block.
Only hashes are shuffled, never the rows' texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.joins import spread_join
from wardstat.llm.storage import saved
from wardstat.operators.ordered import with_earlier

#: A block holds up to two to this power of leaves.
LEVELS = 12
NODES_SCHEMA = "_group string, _place long, _size long, _hash string, _witness array<string>, _top string"


def row_digest(*values: Column) -> Column:
    """Hash of a row: every value as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def append_all(hashes: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """Append ``hashes`` one by one; the hash ``levels`` above them, and the witness of each.

    A witness has one part per level: ``L`` or ``R``, for the side on which the
    sibling stands, and its hash, or nothing where the node was alone.
    """
    witness = [[""] * levels for _ in hashes]
    subtrees: list[tuple[int, int, str]] = []  # height, first leaf, hash

    def complete(end: int) -> None:
        """Join the last two subtrees, which are equally high."""
        (height, middle, right), (_, start, left) = subtrees.pop(), subtrees.pop()
        for leaf in range(start, middle):
            witness[leaf][height] = "R" + right
        for leaf in range(middle, end):
            witness[leaf][height] = "L" + left
        subtrees.append((height + 1, start, digest_of(left + right)))

    for leaf, one in enumerate(hashes):
        subtrees.append((0, leaf, one))
        while len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
            complete(leaf + 1)
    while subtrees[-1][0] < levels:  # nothing follows the last subtree: it rises alone until it finds its like
        height, start, one = subtrees.pop()
        subtrees.append((height + 1, start, digest_of(one)))
        while len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
            complete(len(hashes))
    return subtrees[0][2], witness


def climbed(nodes: DataFrame) -> DataFrame:
    """Add to each node its ``_witness`` and ``_top``, the one hash left of its group.

    ``nodes`` has ``_group``, ``_place`` (from 0), ``_size`` (nodes in the group) and ``_hash``.
    """
    def work(group, table):
        table = table.sort_by("_place")
        size = table["_size"][0].as_py()
        top, witness = append_all(table["_hash"].to_pylist(), min(LEVELS, (size - 1).bit_length()))
        return table.select(["_group", "_place", "_size", "_hash"]).append_column(
            "_witness", pa.array(witness, pa.list_(pa.string()))).append_column("_top", pa.array([top] * len(witness)))

    block = F.shiftright("_place", LEVELS)
    done = saved(nodes.select("_group", "_place", "_size", "_hash", block.alias("_block"))
                 .groupBy("_group", "_block").applyInArrow(work, NODES_SCHEMA))
    if done.where(F.col("_size") > 1 << LEVELS).isEmpty():
        return done
    size = F.shiftright(F.col("_size") - 1, LEVELS) + 1
    roots = done.where(F.col("_place") % (1 << LEVELS) == 0).select(
        "_group", block.alias("_place"), size.alias("_size"), F.col("_top").alias("_hash"))
    above = climbed(roots).select(F.col("_group").alias("_of"), F.col("_place").alias("_block"),
                                  F.col("_witness").alias("_more"), F.col("_top").alias("_above"))
    return (done.withColumn("_at", block)
            .join(above, (F.col("_group") == F.col("_of")) & (F.col("_at") == F.col("_block")))
            .select("_group", "_place", "_size", "_hash", F.concat("_witness", "_more").alias("_witness"),
                    F.col("_above").alias("_top")))


def placed(rows: DataFrame, order: Column) -> DataFrame:
    """Number the rows of each ``_group`` from 0 and add ``_size``, their count."""
    sliced = saved(rows.withColumn("_order", order).repartitionByRange("_group", "_order")
                   .withColumn("_slice", F.spark_partition_id()))
    sizes = sliced.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    numbered = with_earlier(sliced, ["_group"], F.asc("_order"), _place=F.lit(1)).drop("_order", "_slice")
    return spread_join(numbered, sizes, "_group", by="_place")


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``witness`` added.

    ``leaf`` holds each row's hash.  Null keys stand first and rows with equal keys
    in order of their leaves; null is a group of its own, before all others.  A
    table without rows has no root and gives none.  Columns named like the added
    ones are replaced.
    """
    rows = rows.drop("subroot", "root", "witness")
    named = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    numbered = saved(placed(named, F.struct(key, leaf)))
    nodes = climbed(numbered.select("_group", "_place", "_size", F.col(leaf).alias("_hash")))
    subroots = (nodes.where("_place = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"),
                                                 F.col("_top").alias("_hash")))
    subroots = saved(placed(subroots, F.col("_name")))
    tops = (subroots.join(climbed(subroots).select("_place", "_witness", F.col("_top").alias("root")), "_place")
            .select(F.col("_name").alias("_group"), F.col("_hash").alias("subroot"), F.col("_witness").alias("_more"), "root"))
    found = numbered.drop("_size").join(nodes.select("_group", "_place", "_witness"), ["_group", "_place"])
    return (spread_join(found, tops, "_group", by="_place")
            .select(*rows.columns, "subroot", "root", F.concat("_witness", "_more").alias("witness")))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and the siblings in its witness lead to."""
    def up(below: Column, part: Column) -> Column:
        sibling = F.substring(part, 2, 64)
        return F.sha2(F.when(part.startswith("L"), F.concat(sibling, below)).otherwise(F.concat(below, sibling)), 256)

    return F.aggregate(witness, leaf, up)


def siblings(witness: Column) -> Column:
    """The hashes in a witness, from leaf to root, as one text."""
    return F.array_join(F.transform(witness, lambda part: F.substring(part, 2, 64)), "")
