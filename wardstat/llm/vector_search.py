"""Nearest neighbours by inner product, with a forest of sorted hashes.

Every tree gives a vector a long string of bits, one per random hyperplane, and
sorts all vectors by it.  A query's neighbours in that order share the longest
prefixes with it, whatever their length.  It first takes ``WINDOWS[0]`` of them on
either side in all trees at once.  The score of the worst result so far tells how
likely a better vector shares no prefix as long as those already seen in full, in
any tree.  While that chance exceeds ``MISS``, the query ascends to shorter
prefixes in all trees together: to the next window, or to the root, where it
meets every vector once, in blocks of bounded size.

Lengths are made equal by one more component, so that the angle to a query
falls as the inner product grows.  Equal vectors are searched for, and with, once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table

TREES = 8
BITS = 62
#: Rows on either side that a query looks at in each tree, before it ascends to the root.
WINDOWS = (32, 512)
#: Accepted chance of missing a vector that would just enter the result.
MISS = 0.05
#: Queries, and vectors, in one block at the root.
BLOCK_ROWS = 1 << 15
#: Sorted rows that a task looks at together.
PIECE_ROWS = 4096
#: Numbers held at once for scores.
CELLS = 1 << 22
FOUND = "array<struct<worse:double,rep:long>>"  # the score with its sign turned, so that the best comes first


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def classes_of(vectors: DataFrame, key: str, vector: str, query, k: int) -> tuple[DataFrame, DataFrame]:
    """Usable rows (``id``, ``vector``, ``query``), and one row per different vector.

    The latter has ``rep``, its smallest id, whether any of its rows is a ``query``,
    and ``ids``, the smallest ``k`` + 1 ids.
    """
    x = F.col(vector)
    fits = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(
        x, lambda v: v != 0)
    rows = (vectors.where(F.col(key).isNotNull() & F.coalesce(fits, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), x.cast("array<double>").alias("vector"), query.alias("query")))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    ids = (rows.select("vector", "id").distinct().withColumn("_n", first).where(F.col("_n") <= k + 1)
           .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    flags = rows.groupBy("vector").agg(F.min("id").alias("rep"), F.max("query").alias("query"))
    return rows, saved(flags.join(ids, "vector"))


def in_trees(points: DataFrame, queries: DataFrame, longest: float, window: int, k: int) -> DataFrame:
    """The best vectors around each query in every tree: ``query_id``, ``found`` and ``seen``.

    No further vector of the tree shares a prefix of ``seen`` bits with the query.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, query = matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
            planes = np.random.default_rng(7).standard_normal((x.shape[1] + 1, TREES * BITS))
            # A point fills up its length in the last component; a query has nothing there.
            rest = np.where(query, 0.0, np.sqrt(np.maximum(longest ** 2 - (x * x).sum(axis=1), 0)))
            bits = (np.column_stack([x, rest]) @ planes > 0).reshape(-1, BITS)
            codes = bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * TREES), pa.array(codes))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["rep", "vector", "query", "codes"])

    rows = (points.select("rep", "vector", F.lit(False).alias("query"))
            .union(queries.select("rep", "vector", F.lit(True).alias("query"))))
    ordered = (rows.mapInArrow(hashed, "rep long, vector array<double>, query boolean, codes array<long>")
               .select("rep", "vector", "query", F.posexplode("codes").alias("tree", "code"))
               .repartitionByRange("tree", "code", "rep").sortWithinPartitions("tree", "code", "rep"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, start, end in pieces(batches, window):
            x, ids, tree, code, query = (matrix(table["vector"]), *(table[c].to_numpy() for c in ("rep", "tree", "code", "query")))
            mine = start + np.flatnonzero(query[start:end])
            step = max(1, CELLS // (2 * window * x.shape[1]))
            for at in (mine[i:i + step, None] for i in range(0, len(mine), step)):
                near = at + np.delete(np.arange(-window, window + 1), window)
                known = (near >= 0) & (near < len(ids))
                near = np.clip(near, 0, len(ids) - 1)
                same = tree[near] == tree[at]
                shared = np.where(same, BITS - np.frexp((code[near] ^ code[at]).astype(float))[1], 0)
                # Prefixes shrink away from the query, so none outside the window is longer than at its ends.
                seen = np.where(known, shared, BITS)[:, [0, -1]].max(axis=1) + 1
                scores = np.where(known & same & ~query[near], exact_scores(x[at], x[near]), -np.inf)
                yield best_found(ids[at[:, 0]], np.broadcast_to(ids[near], scores.shape), scores, k, seen)

    return ordered.mapInArrow(look, f"query_id long, found {FOUND}, seen int")


def pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[pa.Table, int, int]]:
    """Rows in pieces, each with ``window`` rows before its start and behind its end, where there are so many."""
    held, start = None, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.num_rows - start >= PIECE_ROWS + window:
            end = start + PIECE_ROWS
            yield held.slice(0, end + window), start, end
            cut = max(0, end - window)
            held, start = held.slice(cut), end - cut
    if held is not None:
        yield held, start, held.num_rows


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products along the last axis; equal vectors give equal results wherever they stand."""
    return (a * b).sum(axis=-1)


def best_found(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, seen) -> pa.RecordBatch:
    """The best ``k`` + 1 of each row of ``ids``, ties to the smaller id; scores of minus infinity do not count."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k + 1]
    ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
    real = scores > -np.inf
    found = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(ids[real])], ["worse", "rep"])
    ends = pa.array(np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(queries), pa.ListArray.from_arrays(ends, found),
                                       pa.array(np.broadcast_to(seen, len(queries)).astype(np.int32))], ["query_id", "found", "seen"])


def at_root(points: DataFrame, queries: DataFrame, n_points: int, n_queries: int, k: int) -> DataFrame:
    """``query_id`` and ``found`` for every query and block of all vectors."""
    def place(blocks: int):
        return F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    of_queries, of_points = (max(1, math.ceil(n / BLOCK_ROWS)) for n in (n_queries, n_points))
    asking = queries.select("rep", "vector", place(of_queries).alias("a"), every(of_points).alias("b"))
    # Both sides may come from one table; new names tell their columns apart.
    asked = points.select(F.col("rep").alias("id"), F.col("vector").alias("x"), every(of_queries).alias("a"), place(of_points).alias("b"))

    def compare(left, right):
        if not len(left) or not len(right):  # a hash gave this block nothing on one side
            return types.empty_table()
        ids, x, out = right["id"].to_numpy(), matrix(right["x"]), []
        step = max(1, CELLS // len(ids))
        for start in range(0, len(left), step):
            some = left.slice(start, step)
            q = matrix(some["vector"])
            rough = q @ x.T
            limit = np.partition(rough, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
            # A matrix product rounds differently from place to place; what comes close is scored again.
            row, column = np.nonzero(rough >= limit[:, None] - 1e-9 * np.abs(rough).max())
            size = np.bincount(row, minlength=len(q))
            found = np.arange(size.max()) < size[:, None]
            near, scores = np.zeros(found.shape, dtype=np.int64), np.full(found.shape, -np.inf)
            near[found], scores[found] = ids[column], exact_scores(q[row], x[column])
            out.append(best_found(some["rep"].to_numpy(), near, scores, k, 0))
        return pa.Table.from_batches(out, types)

    types = pa.schema([("query_id", pa.int64()), ("found", pa.list_(pa.struct([("worse", pa.float64()), ("rep", pa.int64())]))),
                       ("seen", pa.int32())])
    return (asking.groupBy("a", "b").cogroup(asked.groupBy("a", "b"))
            .applyInArrow(compare, f"query_id long, found {FOUND}, seen int"))


def merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` + 1 vectors of each query over all trees or blocks, and how much each tree has seen."""
    # A query has one row per tree or block, each with k + 1 vectors at most.
    return found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"),
        F.collect_list("seen").alias("seen"))


def nearest_vectors(vectors: DataFrame, query, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``query`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, in double
    precision; ties go to the smaller key, and a row is no neighbour of its own.
    Vectors that are null or zero or hold a null or non-finite number take no
    part, nor do rows without a key.  Rows that repeat a key and its vector
    count once.  All vectors have one length.
    """
    rows, classes = classes_of(vectors, key, vector, query, k)
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    n, longest = classes.agg(F.count(F.lit(1)), F.max(size)).first()
    asking, results = classes.where("query").select("rep", "vector", size.alias("size")), []
    for window in WINDOWS:
        if 2 * window * TREES >= n:  # the root has fewer vectors to look at
            break
        found = saved(merged(in_trees(classes, asking, longest, window, k), k))
        cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.element_at("found", -1)["worse"] / (F.col("size") * longest)))
        same_side = 1 - F.acos(cosine) / math.pi

        def chance(seen):
            """Chance that a vector like the last one found shares less than ``seen`` bits in every tree."""
            return F.aggregate(seen, F.lit(1.0), lambda total, bits: total * (1 - F.pow("_side", bits)))

        judged = (asking.join(found, F.col("rep") == F.col("query_id"), "left").withColumn("_side", same_side)
                  .withColumn("_done", F.coalesce((F.size("found") > k) & (chance(F.col("seen")) <= MISS), F.lit(False))))
        judged = saved(judged)
        results.append(judged.where("_done").select("query_id", "found"))
        asking = judged.where("NOT _done").select("rep", "vector", "size")
        # The next window shows prefixes shorter by as many bits as it is wider; not worth it where that is too few.
        wider = F.transform("seen", lambda bits: F.greatest(bits - int(math.log2(WINDOWS[-1] / window)), F.lit(1)))
        if window == WINDOWS[-1] or judged.where(~F.col("_done") & (chance(wider) <= MISS)).isEmpty():
            break
    left = asking.count()
    if left:
        results.append(merged(at_root(classes, asking, n, left, k), k).select("query_id", "found"))
    return expanded(rows, classes, results, key, k)


def expanded(rows: DataFrame, classes: DataFrame, results: list[DataFrame], key: str, k: int) -> DataFrame:
    """From different vectors back to rows: every query row with the ids of the vectors found."""
    schema = f"query_id long, rank int, `{key}` long, score double"
    if not results:
        return rows.sparkSession.createDataFrame([], schema)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    members = classes.select("rep", "ids")
    near = (found.select("query_id", F.inline("found")).join(members, "rep")
            .groupBy("query_id").agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct("worse", i.alias("id"))))).alias("near"))
            .select("query_id", F.slice(F.array_sort("near"), 1, k + 1).alias("near")))
    of_class = near.join(classes.select(F.col("rep").alias("query_id"), "vector"), "query_id").select("vector", "near")
    own = rows.where("query").select("id", "vector").distinct().join(of_class, "vector")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (own.select(F.col("id").alias("query_id"), F.posexplode(others).alias("_rank", "_near"))
            .select("query_id", (F.col("_rank") + 1).alias("rank"), F.col("_near.id").alias(key), (-F.col("_near.worse")).alias("score")))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
