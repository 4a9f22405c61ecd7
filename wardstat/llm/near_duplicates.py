"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. One hash function orders all shingles.  A document's sketch is its smallest
   hashes (bottom-k), dealt out to a number of lists by their value.
2. Inverted lists: documents of like length that retain the same few smallest
   values in a list meet there.  Each is paired with two members of the list
   picked by a hash.  If all are close to the first of them, the list is one
   cluster; else all its members are compared, in blocks of bounded size.
3. The overlap of the two sketches within the sketch of their union estimates
   the similarity; pairs far below the threshold are dropped.  The rest joins
   documents to clusters.
4. Within a cluster every two documents are compared on their full shingle
   sets, in blocks of bounded size, and linked if similar enough.  Groups are
   the connected components of these links.

Documents with equal sets are one class from the start, and only one of them
takes part in the comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.blocks import block_pairs, gathered, runs, smallest_linked
from wardstat.llm.components import components
from wardstat.llm.shingles import chunks, mix, word_shingles
from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Values that two documents must share to meet in a list.
SHARED = 6
#: Chance that two documents just at the threshold meet in no list.
MISS = 1e-5
SKETCH = 64
#: How far the estimate may fall below the similarity it stands for.
SLACK = 0.1
COLUMNS = 4096
#: Width of a band of set sizes, in factors of 1 / similarity.
BAND = 4


def n_lists(similarity: float) -> int:
    """Lists needed for documents at the threshold to meet in one of them almost surely."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** SHARED))


def sketch(docs: DataFrame, key: str, text: str, words: int, lists: int) -> DataFrame:
    """``key``, ``n_shingles``, two digests of the set, the ``lists`` that a document is in, and its ``sketch``."""
    retained = 4 * SHARED * lists
    schema = f"`{key}` long, n_shingles long, set_a long, set_b long, lists array<long>, sketch binary"

    def work(batches):
        for batch in batches:
            for start, end, data, begins in chunks(batch.column(1)):
                of, value = word_shingles(data, begins, words)
                n = end - start
                counts = np.bincount(of, minlength=n)
                first = np.cumsum(counts) - counts
                rank = np.arange(len(of)) - first[of]
                mixed = mix(value)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)
                        for x in (mixed, mix(mixed + np.uint64(1)))]
                set_a, set_b = ((s[first + counts] - s[first]).view(np.int64) for s in sums)
                low = rank < retained
                place = of[low] * lists + (mixed[low] % np.uint64(lists)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                place, kept = place[order], mixed[low][order]
                heads = np.flatnonzero(np.diff(place, prepend=-1))
                within = np.arange(len(place)) - np.repeat(heads, np.diff(heads, append=len(place)))
                kept[within >= SHARED] = 0
                shared = np.add.reduceat(kept, heads) if len(heads) else kept
                ids = mix(shared + place[heads].astype(np.uint64) % np.uint64(lists)).view(np.int64)
                per_doc = np.bincount(place[heads] // lists, minlength=n)
                small = (value[rank < SKETCH] >> np.uint64(16)).astype(">u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(np.minimum(counts, SKETCH))]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, n), pa.array(counts.astype(np.int64)), pa.array(set_a), pa.array(set_b),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(per_doc)]).astype(np.int32)), pa.array(ids)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(small)]),
                ], [key, "n_shingles", "set_a", "set_b", "lists", "sketch"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(work, schema)


def estimated_similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Share of common values among the smallest values of both sketches together."""
    none = np.uint64(1 << 40)
    rows = np.full((len(a), 2 * SKETCH), none, dtype=np.uint64)
    for side, column in enumerate((a, b)):
        for i, one in enumerate(column):
            got = np.frombuffer(one.as_py(), dtype=">u4")
            rows[i, side * SKETCH:side * SKETCH + len(got)] = got
    rows.sort(axis=1)
    new = np.diff(rows, axis=1, prepend=none) != 0
    new[:, 0] = True
    new &= rows != none
    in_union = np.cumsum(new, axis=1)
    both = ~new & (rows != none) & (in_union <= SKETCH)
    return both.sum(axis=1) / np.maximum(np.minimum(in_union[:, -1], SKETCH), 1)


def clusters(sketches: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component``: sketches that may have a similar one, with their cluster."""
    lowest = 2 * similarity - 1 - SLACK
    # Similar sets differ in size by a factor of 1 / similarity at most.  A band spans four such factors, and sets
    # within one of its upper end are in the next band too, so any two similar sets share a band.
    place = F.floor(F.log("n_shingles") / (-math.log(similarity) * 1.0001))
    band = F.floor(place / BAND)
    bands = F.when(place % BAND == BAND - 1, F.array(band, band + 1)).otherwise(F.array(band))
    listed = sketches.select("rep", F.explode(F.flatten(F.transform(
        "lists", lambda x: F.transform(bands, lambda b: F.xxhash64(x, b))))).alias("list")).repartition("list")
    pick = F.xxhash64("list", "rep")
    leaders = (listed.groupBy("list").agg(F.min_by("rep", pick).alias("one"), F.max_by("rep", pick).alias("two"),
                                          F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("rep")).alias("members"))
               .where("one != two"))
    # Most lists have one member.  The others are found in one pass and written, as they are read several times.
    listed = saved(listed.join(leaders, "list"))
    met = (listed.withColumn("leader", F.explode(F.array("one", "two"))).where("rep != leader")
           .withColumns({"a": F.least("rep", "leader"), "b": F.greatest("rep", "leader")}))
    of = sketches.select("rep", "sketch")
    both = (met.select("a", "b").distinct().join(of.toDF("a", "sketch_a"), "a").join(of.toDF("b", "sketch_b"), "b")
            .select("a", "b", "sketch_a", "sketch_b"))

    def compared(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                near = estimated_similarity(part.column(2), part.column(3)) >= lowest
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(near)], ["a", "b", "near"])

    def linked_in_block(batches):
        for rows in runs(batches, "_pair"):
            rows = rows.combine_chunks()
            ids, small = rows["rep"].to_numpy(), rows["sketch"].chunk(0)
            size = pc.binary_length(small).to_numpy() // 4
            value = np.frombuffer(b"".join(small.to_pylist()), dtype=">u4")
            common = common_counts(np.repeat(np.arange(len(ids)), size), value, len(ids))
            # The estimate is at most this share, which is quicker to get.
            one, two = np.nonzero(np.triu(common >= lowest * np.maximum(size[:, None], size), 1))
            linked = np.zeros(common.shape, dtype=bool)
            for start in range(0, len(one), 4096):
                x, y = one[start:start + 4096], two[start:start + 4096]
                near = estimated_similarity(small.take(pa.array(x)), small.take(pa.array(y))) >= lowest
                linked[x[near], y[near]] = linked[y[near], x[near]] = True
            least = smallest_linked(ids, linked)
            far = least != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(least[far])], ["a", "b"])

    pairs = saved(both.mapInArrow(compared, "a long, b long, near boolean"))
    # Lists with the same members need one comparison.
    mixed = (met.where("n > 2 AND leader = one").join(pairs.where("NOT near"), ["a", "b"], "left_semi")
             .groupBy("n", "members").agg(F.min("list").alias("list")).select("list"))
    members = block_pairs(listed.join(mixed, "list", "left_semi").select("list", "rep"), "list", "rep")
    links = (gathered(members.select("_pair", "rep").join(of, "rep")).select("_pair", "rep", "sketch")
             .mapInArrow(linked_in_block, "a long, b long"))
    return components(pairs.where("near").select("a", "b").union(links), "a", "b")


def common_counts(of: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` sets have in common, as a matrix."""
    _, column, times = np.unique(value, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    of, column = of[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((n, n), dtype=np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((n, COLUMNS), dtype=np.float32)
        present[of[low:high], column[low:high] - start] = 1
        common += (present @ present.T).astype(np.int64)
    return common


def verified_links(members: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the documents of each cluster as all their true links would.

    ``members`` has ``rep`` and ``component``, ``texts`` has ``rep`` and ``text``.
    """
    percent = round(similarity * 100)

    def work(batches):
        for rows in runs(batches, "_pair"):
            rows = rows.combine_chunks()
            ids = rows["rep"].to_numpy()
            of, value = [], []
            for start, _, data, begins in chunks(rows["text"].chunk(0)):
                text, shingle = word_shingles(data, begins, words)
                of.append(text + start)
                value.append(shingle)
            of = np.concatenate(of)
            common = common_counts(of, np.concatenate(value), len(ids))
            size = np.bincount(of, minlength=len(ids))
            linked = common * 100 >= (size[:, None] + size - common) * percent
            least = smallest_linked(ids, linked)
            far = least != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(least[far])], ["a", "b"])

    # Blocks are dealt out by id alone, so that texts move only once more.
    placed = block_pairs(members, "component", "rep").select("_pair", "rep")
    return gathered(placed.join(texts, "rep")).select("_pair", "rep", "text").mapInArrow(work, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked when their sets of ``words``-word shingles have at
    least ``similarity`` (in whole percent) in common.  ``component_id`` is
    the smallest key of a document's group and that document alone is kept.
    Documents without words are linked with nothing.  Keys are distinct
    integers; rows that repeat a key belong to one group.
    """
    read = saved(sketch(docs, key, text, words, n_lists(similarity)))
    digest = ["set_a", "set_b", "n_shingles"]
    classes = read.where("n_shingles > 0").groupBy(*digest).agg(F.min(key).alias("rep"))
    classes = saved(classes)
    sketches = saved(read.join(classes.select(F.col("rep").alias(key)), key, "left_semi")
                     .dropDuplicates([key]).select(F.col(key).alias("rep"), "n_shingles", "lists", "sketch"))
    found = clusters(sketches, similarity).withColumnRenamed("node", "rep")
    texts = docs.select(F.col(key).cast("long").alias("rep"), F.col(text).alias("text"))
    links = verified_links(found, texts, words, similarity)
    groups = components(links, "a", "b").withColumnRenamed("node", "rep")
    of_class = classes.join(groups, "rep", "left").select(*digest, F.coalesce("component", "rep").alias("_group"))
    return (read.select(key, *digest).join(of_class, digest, "left")
            .select(key, "n_shingles", F.coalesce("_group", key).alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, words=3, similarity=0.85)
