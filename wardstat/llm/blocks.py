"""Comparing all members of a group with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512


def block_pairs(rows: DataFrame, group: str, member: str, size: int | None = None) -> DataFrame:
    """Deal each group out to pairs of blocks, so that any two members meet in one of them.

    Adds ``_pair`` (equal for rows that meet) and ``_side``: 0 and 1 for the
    two blocks of a pair, 0 for a block that meets itself.  A group of up to
    ``size`` rows (by default 512) is one block.  Groups of one row are left out.
    """
    counts = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select(group, F.ceil(F.col("_n") / (size or BLOCK_ROWS)).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int")
    return (rows.join(counts, group).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_pair", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("_side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_own", "_other", "_blocks"))


def gathered(rows: DataFrame) -> DataFrame:
    """Rows of :func:`block_pairs` with those that meet in one partition, sorted by ``_pair``."""
    return rows.repartition("_pair").sortWithinPartitions("_pair")


def paired_blocks(rows: DataFrame, group: str, member: str, size: int | None = None) -> DataFrame:
    """The rows of :func:`block_pairs`, gathered."""
    return gathered(block_pairs(rows, group, member, size))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key``, from sorted batches."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest one reachable through the matrix ``linked``."""
    least, linked = ids.copy(), linked | np.eye(len(ids), dtype=bool)
    while True:
        near = np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        if (near == least).all():
            return least
        least = near
