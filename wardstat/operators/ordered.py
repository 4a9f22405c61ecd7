"""Ranks and running totals over an order, without one task that holds a whole group.

Rows are cut into slices along the order by Spark's range partitioning, which
samples them, so slices are even however crowded the values are.  What stands
in earlier slices comes from a table of one row per group and slice; the rest
is a window within each slice.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliced(df: DataFrame, by: list[str], order: Column) -> DataFrame:
    """Add ``_slice``, which rises along ``order`` within each group of ``by``.

    The result is kept in the session's cache: cuts come from a sample, and all
    that reads them must see the same ones.
    """
    return df.repartitionByRange(*by, order).withColumn("_slice", F.spark_partition_id()).persist()


def with_earlier(placed: DataFrame, by: list[str], order: Column, **sums: Column) -> DataFrame:
    """Add, for each name in ``sums``, its total over the earlier rows of the same group.

    ``placed`` comes from :func:`sliced` with the same groups and order; no two
    rows of a group may be equal in the order.
    """
    along = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, "_slice"]
    slices = (placed.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
              .select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                      *[F.coalesce(F.sum(name).over(along), F.lit(0)).alias(f"_{name}") for name in sums]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(slices), same)  # one row per group and slice
            .select(*placed.columns, *[(F.col(f"_{name}") + F.coalesce(F.sum(value).over(inside), F.lit(0))).alias(name)
                                       for name, value in sums.items()]))
