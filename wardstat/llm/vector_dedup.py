"""Near-duplicate vectors by cosine similarity.

Random hyperplanes cut the space; the sides on which a vector lies are its
sign hash.  Vectors with equal hashes in one of several tables are compared
exactly, in double precision, and linked if similar enough.  Linked vectors
form groups: the connected components.

Equal vectors are one class with a count, and only one of them is compared.
A large bucket is compared in blocks of bounded size; pairs are counted where
they meet and never written out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.blocks import paired_blocks, runs, smallest_linked
from wardstat.llm.components import components
from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table

SIMILARITY = 0.93
#: Chance that two vectors just at the threshold share no bucket.
MISS = 1e-5
#: Bits are added until a bucket holds about so many unrelated vectors.
BUCKET_ROWS = 1024


def table_plan(similarity: float, largest_label: int) -> tuple[int, int]:
    """Bits of a hash and number of tables for labels of up to ``largest_label`` vectors."""
    bits = max(2, math.ceil(math.log2(max(largest_label, 1) / BUCKET_ROWS)))
    same_side = 1 - math.acos(similarity) / math.pi
    return bits, math.ceil(math.log(MISS) / math.log(1 - same_side ** bits))


def sign_hashes(classes: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add ``hashes``, one sign hash per table, to rows with ``vector``."""
    kind = classes.schema["_label"].dataType.simpleString()
    schema = f"rep long, _label {kind}, vector array<float>, times long, hashes array<int>"
    names = ["rep", "_label", "vector", "times"]

    def work(batches):
        planes = {}
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            hashes = np.zeros((batch.num_rows, tables), dtype=np.int32)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                own = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                signs = (own.astype(np.float64) @ planes[size] > 0).reshape(len(rows), tables, bits)
                hashes[rows] = signs @ (1 << np.arange(bits))
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), pa.array(hashes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, flat], [*names, "hashes"])

    return classes.select(*names).mapInArrow(work, schema)


def compared(hashed: DataFrame, similarity: float) -> DataFrame:
    """``rep``, ``links`` and ``least`` for vectors with a similar one in a bucket.

    ``links`` counts the linked vectors first met in this bucket, and
    ``least`` is the smallest vector reachable through the bucket's links.
    """
    in_buckets = (hashed.select("*", F.posexplode("hashes").alias("table", "_hash"))
                  .withColumn("bucket", F.xxhash64("_label", F.size("vector"), "table", "_hash")))
    blocks = paired_blocks(in_buckets, "bucket", "rep").select(
        "_pair", "_side", "rep", "times", "table", "vector", "hashes")

    def work(batches):
        for rows in runs(batches, "_pair"):
            rows = rows.combine_chunks()
            ids, times = rows["rep"].to_numpy(), rows["times"].to_numpy()
            side, table = rows["_side"].to_numpy(), rows["table"][0].as_py()
            unit = rows["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            linked = unit @ unit.T >= similarity
            np.fill_diagonal(linked, False)
            if side.any():
                linked &= side[:, None] != side
            least = smallest_linked(ids, linked)
            hashes = rows["hashes"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
            for earlier in range(table):
                linked &= hashes[:, earlier, None] != hashes[:, earlier]
            links = linked @ times
            any_link = (least != ids) | (links > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[any_link]) for x in (ids, links, least)], ["rep", "links", "least"])

    return blocks.mapInArrow(work, "rep long, links long, least long")


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       label: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors are linked when their labels are equal and their cosine is at
    least ``similarity``.  ``component_id`` is the smallest key of a vector's
    group, and that vector alone is kept.  Vectors without a label, null or
    zero ones, and those with a null or non-finite number are linked with
    nothing.  Keys are distinct integers.
    """
    v = F.col(vector)
    usable = (F.col(label).isNotNull() & v.isNotNull()
              & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("_label"),
                          F.when(usable, v.cast("array<float>")).alias("vector"))
    classes = saved(rows.where("vector is not null").groupBy("_label", "vector")
                    .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("times")))
    largest = classes.groupBy("_label").count().agg(F.max("count")).first()[0]
    found = saved(compared(sign_hashes(classes, *table_plan(similarity, largest or 0)), similarity))
    groups = components(found, "rep", "least").withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "rep", "left").join(groups, "rep", "left")
             .select("_label", "vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    return (rows.join(known, ["_label", "vector"], "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
