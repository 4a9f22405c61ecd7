"""Boosted trees and forests, many ensembles at once.

Rows are binned once per training set.  A tree then grows level by level from
sums of three row statistics by node, feature and bin: gradient, curvature and
weight for boosting; weighted label, weight and row count for a forest.  The
best split is the one that lowers the penalised loss most, to second order.

* A set of more than ``LOCAL_ROWS`` rows lies in the executors' memory, in blocks
  of arrays.  One short job per level sums them for the open nodes of all
  ensembles together, so the number of jobs depends on rounds and depth and not
  on the number of ensembles.
* A smaller set needs no sums across tasks: its trees grow where its rows lie,
  one task per ensemble, or per few trees of a forest.

Of two sibling nodes of a boosted tree only the lighter one is summed; the other
has what is left of their parent.  Both ways give the same trees.  Statistics are whole multiples of ``1 / SCALE``, so
their sums do not depend on the order of rows; rows and features are drawn by a
hash of row key, tree and node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from operator import add
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sources.store import delete, work_dir, written

#: Largest training set, in rows, whose trees grow in one task.
LOCAL_ROWS = 1_000_000
#: Trees that one task grows for a forest, and that all forests over large sets grow at once.
FOREST_TREES = 20
#: Rounds of boosting over a large set between two written copies of its margins.
ROUNDS_PER_COPY = 16
#: Rows of a large set that lie in one block at most.
BLOCK_ROWS = 500_000
#: Rows that one task sums at most, where there are more of them than all cores together hold.
PART_ROWS = 4_000_000
#: Rows that one task scores at once, about.
SCORED_ROWS = 100_000
#: Nodes whose sums travel together, and nodes that are written at once.
NODES, WRITTEN_NODES = 16, 200_000
BINS = 128
#: Rows of a training set from which the borders of its bins are taken, at most.
BIN_ROWS = 50_000
SCALE = float(1 << 20)
MIN_GAIN = 1e-6
#: Chance of a bootstrap taking a row at most 0, 1, 2, ... times.
TIMES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

TREES_SCHEMA = ("model string, tree int, node int, feature int, threshold double, value double, gain double, "
                "weight double")
BLOCK_SCHEMA = "source string, key binary, label binary, x binary"


class Ensemble(NamedTuple):
    """How one ensemble is grown; ``source`` names its training set."""

    source: str
    boosted: bool
    trees: int
    depth: int
    features: int  # candidates per tree when boosted, per split in a forest
    weights: tuple[float, float]  # of rows with label 0 and 1
    least: float  # in each leaf: curvature when boosted, rows in a forest
    rate: float = 1.0
    rows: float = 1.0  # share of rows in each boosted tree; a forest takes a bootstrap
    penalty: float = 0.0
    seed: int = 42


class Tree:
    """A tree under growth.  Node 1 is the root, and the children of node i are 2i and 2i + 1."""

    def __init__(self, depth: int):
        n = 2 << depth
        self.feature, self.cut = np.full(n, -1), np.zeros(n, dtype=int)
        self.gain, self.sums = np.zeros(n), np.zeros((3, n))
        self.height = 0

    def split(self, nodes, feature, cut, gain, total, low) -> np.ndarray:
        """Split those of ``nodes`` that gain by it and return their children."""
        self.sums[:, nodes] = total
        go = gain > MIN_GAIN
        nodes, low = nodes[go], low[:, go]
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = feature[go], cut[go], gain[go]
        self.height += len(nodes) > 0
        self.sums[:, 2 * nodes], self.sums[:, 2 * nodes + 1] = low, total[:, go] - low
        return np.sort(np.concatenate([2 * nodes, 2 * nodes + 1]))

    def step(self, x: np.ndarray, at: np.ndarray, levels: int = 1) -> np.ndarray:
        """The nodes ``levels`` below ``at`` to which rows go; a leaf keeps its rows."""
        inner = self.feature >= 0
        low, feature = np.arange(len(inner)) << inner, np.maximum(self.feature, 0)
        cut = np.where(inner, self.cut, BINS).astype(np.uint8)  # no bin lies above a leaf's
        values, first = x.ravel(), np.arange(len(x)) * x.shape[1]
        for _ in range(levels):
            at = low.take(at) + (values.take(first + feature.take(at)) > cut.take(at))
        return at

    def place(self, x: np.ndarray) -> np.ndarray:
        return self.step(x, np.ones(len(x), dtype=int), self.height)

    def values(self, how: Ensemble) -> np.ndarray:
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.nan_to_num(how.rate * self.sums[0] / (self.sums[1] + how.penalty))

    def rows(self, name: str, number: int, how: Ensemble, borders) -> pa.RecordBatch:
        nodes = np.flatnonzero(self.sums[2] > 0)
        feature, cut = self.feature[nodes], self.cut[nodes]
        threshold = [borders[f][c] if f >= 0 else None for f, c in zip(feature, cut)]
        weight = self.sums[2 if how.boosted else 1]
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(nodes)), pa.array(np.full(len(nodes), number, np.int32)),
             pa.array(nodes.astype(np.int32)), pa.array(feature.astype(np.int32)), pa.array(threshold, pa.float64()),
             pa.array(self.values(how)[nodes]), pa.array(self.gain[nodes]), pa.array(weight[nodes])],
            ["model", "tree", "node", "feature", "threshold", "value", "gain", "weight"])


def draws(*parts) -> np.ndarray:
    """Numbers in [0, 1) that look random but depend only on the whole numbers given."""
    mixed = np.zeros(1, dtype=np.uint64)
    for part in parts:
        mixed = (mixed ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = mixed ^ (mixed >> np.uint64(29))
    return (mixed >> np.uint64(11)) * 2.0 ** -53


def statistics(how: Ensemble, number: int, key, label, margin) -> tuple[np.ndarray, np.ndarray]:
    """Which rows tree ``number`` learns from, and their three statistics."""
    drawn = draws(how.seed, number, key)
    times = drawn < how.rows if how.boosted else np.searchsorted(TIMES, drawn, side="right")
    taken = np.flatnonzero(times)
    label, times = label[taken], times[taken]
    weight = np.where(label == 1, how.weights[1], how.weights[0])
    if how.boosted:
        chance = 1 / (1 + np.exp(-margin[taken]))
        found = weight * (label - chance), weight * chance * (1 - chance), weight
    else:
        found = times * weight * label, times * weight, times
    return taken, np.rint(np.stack(found) * SCALE) / SCALE


def candidates(how: Ensemble, number: int, nodes: np.ndarray, width: int) -> np.ndarray:
    """Features that may split each node, in order."""
    of = np.zeros_like(nodes) if how.boosted else nodes
    drawn = draws(how.seed, number, of[:, None], np.arange(width) + 1)
    return np.sort(np.argsort(drawn, axis=1)[:, :how.features], axis=1)


def rows_in(nodes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of the rows whose node, in ``at``, is one of ``nodes``."""
    wanted = np.zeros(max(nodes[-1], at.max(initial=0)) + 1, dtype=bool)
    wanted[nodes] = True
    return np.flatnonzero(wanted.take(at))


def histograms(x, found, at, nodes, chosen) -> np.ndarray:
    """Sums of each statistic by node of ``nodes``, candidate feature and bin; ``at`` holds the rows' nodes."""
    here = rows_in(nodes, at)
    if len(here) < len(at):
        x, found, at = x.take(here, axis=0), found.take(here, axis=1), at.take(here)
    place = np.searchsorted(nodes, np.arange(nodes[-1] + 1)).take(at)
    sums = np.empty((3, len(nodes), chosen.shape[1], BINS))
    values, rows, first = x.ravel(), np.arange(len(x)) * x.shape[1], place * BINS
    for j in range(chosen.shape[1]):
        same = (chosen[:, j] == chosen[0, j]).all()
        cell = first + (x[:, chosen[0, j]] if same else values.take(rows + chosen[:, j].take(place)))
        for part, one in zip(sums, found):
            part[:, j] = np.bincount(cell, one, len(nodes) * BINS).reshape(-1, BINS)
    return sums


def sums_over(how: Ensemble, number: int, tree: Tree, nodes, key, label, x, margin) -> np.ndarray:
    """:func:`histograms` of tree ``number`` over a block; statistics are made only for rows in ``nodes``."""
    at = tree.place(x)
    here = rows_in(nodes, at)
    taken, found = statistics(how, number, key.take(here), label.take(here), None if margin is None else margin.take(here))
    here = here.take(taken)
    return histograms(x.take(here, axis=0), found, at.take(here), nodes, candidates(how, number, nodes, x.shape[1]))


def lighter(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Of each two siblings in ``nodes`` the one with less weight."""
    if nodes[0] == 1:
        return nodes
    return nodes[0::2] + (tree.sums[2, nodes[0::2]] > tree.sums[2, nodes[1::2]])


def with_siblings(sums: np.ndarray, summed: np.ndarray, nodes: np.ndarray, above) -> np.ndarray:
    """Sums of all ``nodes`` from those of the ``summed`` ones and ``above``, the level over them and its sums."""
    if nodes[0] == 1:
        return sums
    out, place = np.empty((3, len(nodes), *sums.shape[2:])), np.searchsorted(nodes, summed)
    out[:, place] = sums
    out[:, place ^ 1] = above[1][:, np.searchsorted(above[0], summed // 2)] - sums
    return out


def best_splits(sums: np.ndarray, chosen: np.ndarray, how: Ensemble) -> tuple[np.ndarray, ...]:
    """Feature, last bin of the low side, gain, and the sums of all and of the low side, for each node."""
    low = sums.cumsum(axis=3)[..., :-1]
    total = sums[:, :, :1].sum(axis=3, keepdims=True)
    high = total - low
    least = 1 if how.boosted else 2

    def strength(part):
        return part[0] ** 2 / np.maximum(part[1] + how.penalty, 1e-12)

    gain = np.where((low[least] >= how.least) & (high[least] >= how.least),
                    strength(low) + strength(high) - strength(total), 0).reshape(len(chosen), -1)
    best, all_nodes = gain.argmax(axis=1), np.arange(len(chosen))
    feature, cut = best // (BINS - 1), best % (BINS - 1)
    return chosen[all_nodes, feature], cut, gain[all_nodes, best], total[:, :, 0, 0], low[:, all_nodes, feature, cut]


def grown(how: Ensemble, number: int, x, found) -> Tree:
    """Tree ``number`` over rows that are all here."""
    tree, nodes, at, above = Tree(how.depth), np.array([1]), np.ones(len(x), dtype=int), None
    for _ in range(how.depth):
        chosen = candidates(how, number, nodes, x.shape[1])
        if how.boosted:  # all nodes of a tree have the same candidates
            summed = lighter(tree, nodes)
            sums = with_siblings(histograms(x, found, at, summed, chosen[:len(summed)]), summed, nodes, above)
            above = nodes, sums
        else:
            sums = histograms(x, found, at, nodes, chosen)
        nodes = tree.split(nodes, *best_splits(sums, chosen, how))
        if not len(nodes):
            break
        at = tree.step(x, at)
        open_rows = at >= 1 << int(nodes[0]).bit_length() - 1
        if not open_rows.all():
            x, found, at = x[open_rows], found[:, open_rows], at[open_rows]
    return tree


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Binned rows, one per entry of a column of equally long binaries."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = b"".join(column.to_pylist())
    return np.frombuffer(values, dtype=np.uint8).reshape(len(column), -1)


def bin_borders(rows: DataFrame, sizes: dict[str, int], width: int) -> dict[str, list[np.ndarray]]:
    """Upper borders of each feature's bins in each training set, from a sample drawn by row key."""
    share = F.lit(1.0)
    for source, n in sizes.items():
        share = F.when(F.col("source") == source, F.lit(min(1.0, BIN_ROWS / max(n, 1)))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("bins"), "key"), F.lit(1 << 20)) < share * (1 << 20)
    # Every value of so small a sample stays in the sketch, so the borders do not depend on the order of rows.
    parts = F.lit([float(i) / BINS for i in range(1, BINS)])  # made once: thousands of separate literals take seconds
    found = rows.where(drawn).groupBy("source").agg(*[
        F.percentile_approx(F.col("features")[j], parts, 4 * BIN_ROWS).alias(f"b{j}") for j in range(width)]).collect()
    return {r["source"]: [np.unique(r[f"b{j}"]) for j in range(width)] for r in found}


def binned(rows: DataFrame, borders: dict[str, list[np.ndarray]]) -> DataFrame:
    """``source, key, label`` and ``x``, one byte per feature: the number of borders below its value."""
    def work(batches):
        for batch in batches:
            source = np.array(batch.column(0).to_pylist(), dtype=object)
            values = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.zeros(values.shape, dtype=np.uint8)
            for one in set(source):
                mine = source == one
                for j, border in enumerate(borders.get(one, [])):
                    x[mine, j] = np.searchsorted(border, values[mine, j])
            x = [row.tobytes() for row in x]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(x, pa.binary())], ["source", "key", "label", "x"])

    return (rows.select("source", F.col("key").cast("long").alias("key"), F.col("label").cast("int").alias("label"),
                        "features").mapInArrow(work, "source string, key long, label int, x binary"))


def grow_in_tasks(rows: DataFrame, plan: dict[str, Ensemble], borders) -> DataFrame:
    """The trees of ensembles over small training sets, each grown by one task."""
    jobs = [(name, first) for name, how in plan.items()
            for first in range(0, how.trees, how.trees if how.boosted else FOREST_TREES)]

    def work(group, table):
        name, first = group[0].as_py(), group[1].as_py()
        how, x = plan[name], matrix(table["x"])
        key, label = table["key"].to_numpy(), table["label"].to_numpy()
        margin, trees = np.zeros(len(x)), []
        for number in range(first, how.trees if how.boosted else min(how.trees, first + FOREST_TREES)):
            taken, found = statistics(how, number, key, label, margin)
            tree = grown(how, number, x[taken], found)
            if how.boosted:
                margin += tree.values(how)[tree.place(x)]
            trees.append(tree.rows(name, number, how, borders[how.source]))
        return pa.Table.from_batches(trees)

    # Several partitions per job, so that few jobs share a task.
    return (dealt(rows, plan, jobs).repartition(4 * len(jobs), "model", "first")
            .groupBy("model", "first").applyInArrow(work, TREES_SCHEMA))


def dealt(rows: DataFrame, plan: dict[str, Ensemble], jobs: list[tuple[str, int]]) -> DataFrame:
    """Each row once for every job, (ensemble, first tree), over its training set."""
    todo = F.lit(None)
    for source in {how.source for how in plan.values()}:
        mine = [F.struct(F.lit(name).alias("model"), F.lit(first).alias("first"))
                for name, first in jobs if plan[name].source == source]
        todo = F.when(F.col("source") == source, F.array(*mine)).otherwise(todo)
    return rows.select(F.inline(todo), "key", "label", "x")


def blocks(rows: DataFrame, sizes: dict[str, int]) -> RDD:
    """Binned rows of the sets in ``sizes`` as ``(source, key, label, x)``, arrays of many rows each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            source = np.array(batch.column(0).to_pylist(), dtype=object)
            key, label, x = batch.column(1).to_numpy(), batch.column(2).to_numpy(), matrix(batch.column(3))
            for one in set(source):
                mine = source == one
                held.setdefault(one, []).append((key[mine], label[mine], x[mine]))
                if sum(len(part[0]) for part in held[one]) >= BLOCK_ROWS:
                    yield block(one, held.pop(one))
        for one, parts in held.items():
            yield block(one, parts)

    def block(source, parts):
        return pa.RecordBatch.from_arrays(
            [pa.array([source]), *[pa.array([np.concatenate(part).tobytes()], pa.binary()) for part in zip(*parts)]],
            ["source", "key", "label", "x"])

    def arrays(r):
        key = np.frombuffer(r["key"], dtype=np.int64)
        return r["source"], key, np.frombuffer(r["label"], dtype=np.int32), np.frombuffer(r["x"], dtype=np.uint8).reshape(len(key), -1)

    parts = max(rows.sparkSession.sparkContext.defaultParallelism, sum(sizes.values()) // PART_ROWS)
    return rows.where(F.col("source").isin(*sizes)).repartition(parts).mapInArrow(pack, BLOCK_SCHEMA).rdd.map(arrays)


def grow_boosted(rows: RDD, plan: dict[str, Ensemble], width: int, folder: str) -> Iterator[tuple[str, int, Tree]]:
    """The trees of boosted ensembles over large training sets, all ensembles' trees of a round together.

    Each block carries the margins of its rows.  Every few rounds the blocks are
    written to ``folder``, so that a lost one is never recomputed from far back.
    """
    def first_margins(block):
        source, key = block[:2]
        return *block, {name: np.zeros(len(key)) for name, how in plan.items() if how.source == source}

    def sums_of(number, trees, summed):
        def partial(part):
            sums = {}
            for _, key, label, x, margins in part:
                for name in margins.keys() & summed.keys():
                    sums[name] = sums.get(name, 0) + sums_over(
                        plan[name], number, trees[name], summed[name], key, label, x, margins[name])
            yield from sums.items()
        return partial

    def raised(trees):
        def work(block):
            *data, x, margins = block
            return *data, x, {name: margin + trees[name].values(plan[name])[trees[name].place(x)] if name in trees else margin
                              for name, margin in margins.items()}
        return work

    now, before, copy = rows.map(first_margins).persist(StorageLevel.MEMORY_AND_DISK), None, None
    for number in range(max(how.trees for how in plan.values())):
        trees = {name: Tree(how.depth) for name, how in plan.items() if number < how.trees}
        growing, above = {name: np.array([1]) for name in trees}, {}
        while growing:
            summed = {name: lighter(trees[name], nodes) for name, nodes in growing.items()}
            found = {}
            # One entry per ensemble and partition; a shuffle would take longer than adding them here.
            for name, sums in now.mapPartitions(sums_of(number, trees, summed)).collect():
                found[name] = found.get(name, 0) + sums
            if before:
                before.unpersist()
                before = None
            for name, nodes in [*growing.items()]:
                chosen = candidates(plan[name], number, nodes, width)
                part = found[name] if name in found else np.zeros((3, len(summed[name]), chosen.shape[1], BINS))
                sums = with_siblings(part, summed[name], nodes, above.get(name))
                above[name] = nodes, sums
                growing[name] = trees[name].split(nodes, *best_splits(sums, chosen, plan[name]))
            growing = {name: nodes for name, nodes in growing.items() if len(nodes) and nodes[0] < 1 << plan[name].depth}
        yield from ((name, number, tree) for name, tree in trees.items())
        before, now = now, now.map(raised(trees))
        if (number + 1) % ROUNDS_PER_COPY == 0:
            now.saveAsPickleFile(f"{folder}/{number}", 1)
            now = rows.context.pickleFile(f"{folder}/{number}")
            if copy:
                delete(SparkSession.active(), copy)
            copy = f"{folder}/{number}"
        now.persist(StorageLevel.MEMORY_AND_DISK)
    now.unpersist()
    if before:
        before.unpersist()


def grow_forests(rows: RDD, plan: dict[str, Ensemble], width: int) -> Iterator[tuple[str, int, Tree]]:
    """The trees of forests over large training sets, a few of each forest together."""
    def sums_of(trees, growing):
        def partial(block):
            source, key, label, x = block
            for (name, number), nodes in growing.items():
                if plan[name].source == source:
                    sums = sums_over(plan[name], number, trees[name, number], nodes, key, label, x, None)
                    for start in range(0, len(nodes), NODES):
                        yield (name, number, start), sums[:, start:start + NODES]
        return partial

    def choose(growing):
        def work(found):
            (name, number, start), sums = found
            chosen = candidates(plan[name], number, growing[name, number][start:start + NODES], width)
            return (name, number), start, best_splits(sums, chosen, plan[name])
        return work

    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    at_once = max(1, FOREST_TREES // len(plan))
    for first in range(0, max(how.trees for how in plan.values()), at_once):
        trees = {(name, number): Tree(how.depth) for name, how in plan.items()
                 for number in range(first, min(how.trees, first + at_once))}
        growing = {of: np.array([1]) for of in trees}
        while growing:
            found = {}
            splits = rows.flatMap(sums_of(trees, growing)).reduceByKey(add, rows.getNumPartitions()).map(choose(growing))
            for of, start, split in splits.collect():  # a few numbers per open node
                found.setdefault(of, []).append((start, split))
            below = {}
            for of, parts in found.items():
                parts = [split for _, split in sorted(parts, key=lambda part: part[0])]
                below[of] = trees[of].split(growing[of], *[np.concatenate(column, axis=-1) for column in zip(*parts)])
            growing = {of: nodes for of, nodes in below.items() if len(nodes) and nodes[0] < 1 << plan[of[0]].depth}
        yield from ((*of, tree) for of, tree in trees.items())
    rows.unpersist()


def fit_trees(rows: DataFrame, plan: dict[str, Ensemble], local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Fit every ensemble of ``plan``; one row per node of each tree.

    ``rows`` has ``source`` (the training set), a numeric ``key``, ``label`` (0 or 1)
    and ``features``, an array of numbers without nulls, equally long in all rows.
    A node has ``feature`` -1 if it is a leaf; else rows with at most ``threshold``
    go to node ``2 * node``, others to the next one.  ``weight`` is the training
    weight that reached the node.  A training set without rows gives no trees.
    The result is a table in the work folder, since many forests have millions of nodes.
    """
    spark = rows.sparkSession
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = {name: how for name, how in plan.items() if sizes.get(how.source)}
    if not plan:
        return spark.createDataFrame([], TREES_SCHEMA)
    width = len(rows.select("features").head()["features"])
    borders = bin_borders(rows, sizes, width)
    found, copy = written(binned(rows, borders))
    path = f"{work_dir(spark)}/scratch/{uuid4().hex}"
    small = {name: how for name, how in plan.items() if sizes[how.source] <= local_rows}
    if small:
        grow_in_tasks(found, small, borders).write.parquet(path)
    boosted, forests = ({name: how for name, how in plan.items() if name not in small and how.boosted == kind}
                        for kind in (True, False))
    if boosted or forests:
        packed = blocks(found, {source: n for source, n in sizes.items() if n > local_rows})
        margins = f"{path}-margins"
        trees = [grow_boosted(packed, boosted, width, margins)] if boosted else []
        write_trees(spark, chain(*trees, *([grow_forests(packed, forests, width)] if forests else [])), plan, borders, path)
        delete(spark, margins)
    delete(spark, copy)
    return spark.read.schema(TREES_SCHEMA).parquet(path)


def write_trees(spark: SparkSession, trees: Iterator[tuple[str, int, Tree]], plan, borders, path: str) -> None:
    """Append trees to the table at ``path`` as they come, many at once."""
    held = []
    for name, number, tree in trees:
        held.append(tree.rows(name, number, plan[name], borders[plan[name].source]))
        if sum(len(part) for part in held) >= WRITTEN_NODES:
            spark.createDataFrame(pa.Table.from_batches(held)).write.mode("append").parquet(path)
            held = []
    if held:
        spark.createDataFrame(pa.Table.from_batches(held)).write.mode("append").parquet(path)


def tree_margins(trees: list[tuple[np.ndarray, ...]], x: np.ndarray) -> np.ndarray:
    """Sum of the values that ``trees`` give to each row of ``x``."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for f, t, v in trees:
        at = np.ones(len(x), dtype=int)
        while True:
            inner = f[at] >= 0
            if not inner.any():
                break
            at = np.where(inner, 2 * at + (x[rows, f[at]] > t[at]), at)
        total += v[at]
    return total


def packed_trees(trees: DataFrame) -> DataFrame:
    """One row per tree: ``model``, ``tree``, and each node's feature ``f``, threshold ``t`` and value ``v`` as bytes."""
    def pack(group, table):
        node = table["node"].to_numpy()
        columns = np.full(node.max() + 1, -1, np.int16), np.zeros(node.max() + 1), np.zeros(node.max() + 1)
        for column, name in zip(columns, ("feature", "threshold", "value")):
            column[node] = table[name].fill_null(0).to_numpy()
        return pa.table({"model": [group[0].as_py()], "tree": pa.array([group[1].as_py()], pa.int32()),
                         **{name: pa.array([column.tobytes()], pa.binary()) for name, column in zip("ftv", columns)}})

    return trees.groupBy("model", "tree").applyInArrow(pack, "model string, tree int, f binary, t binary, v binary")


def tree_scores(rows: DataFrame, trees: DataFrame, boosted: bool, keep) -> DataFrame:
    """``keep`` columns, ``model`` and ``score``, the chance of label 1 under the ensemble that column ``model`` names.

    The values of boosted trees add up to log-odds; those of a forest are averaged.
    Rows are dealt out in parts of bounded size, and each part meets its
    ensemble's trees in a task; the trees never pass through the driver.
    """
    columns = [*keep, "model"]
    schema = rows.select(*columns).withColumn("score", F.lit(0.0)).schema
    parts = -(-rows.count() // SCORED_ROWS) or 1
    dealt = rows.select(*columns, "features", F.pmod(F.xxhash64(*keep, "features"), F.lit(parts)).cast("int").alias("_part"))
    copies = packed_trees(trees).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def work(group, mine, packed):
        if not mine.num_rows:
            return mine.select(columns).append_column("score", pa.array([], pa.float64()))
        if not packed.num_rows:
            raise ValueError(f"no trees of {group[0].as_py()}")
        packed = packed.sort_by("tree")
        found = [tuple(np.frombuffer(one.as_py(), dtype) for one, dtype in zip(tree, (np.int16, float, float)))
                 for tree in zip(*[packed[name] for name in "ftv"])]
        x = mine["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(mine.num_rows, -1)
        total = tree_margins(found, x)
        score = 1 / (1 + np.exp(-total)) if boosted else total / (packed["tree"][-1].as_py() + 1)
        return mine.select(columns).append_column("score", pa.array(score))

    return dealt.groupBy("model", "_part").cogroup(copies.groupBy("model", "_part")).applyInArrow(work, schema)
