"""Feature preparation: mode imputation, label encoding, assembly, scaling, weights.

Fitted state is small and explicit: a modes table (one row per column), a
codes table (one row per column and value) and per-position means and
deviations.  Applying it is a projection, or a join with the codes table
that adaptive execution broadcasts only when its measured size is small.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.ordered import sliced, with_earlier
from wardstat.operators.profiling import column_modes, column_values

log = logging.getLogger(__name__)


def fit_modes(df: DataFrame, cols, by=()) -> DataFrame:
    """Modes table ``(by..., column_name, mode, n)``: most frequent value, ties to the smallest."""
    return column_modes(df, cols, by)


def impute_modes(df: DataFrame, modes: DataFrame) -> DataFrame:
    """Fill nulls of each column named in ``modes`` with its mode, that of the row's own ``source`` if modes have one."""
    filled = {}
    for r in modes.where(F.col("mode").isNotNull()).collect():  # one row per column, and training set
        if "source" in modes.columns:
            found = filled.get(r["column_name"], F.lit(None))
            filled[r["column_name"]] = F.when(F.col("source") == r["source"], F.lit(r["mode"])).otherwise(found)
        else:
            filled[r["column_name"]] = F.lit(r["mode"])
    return df.withColumns({c: F.coalesce(F.col(c), mode) for c, mode in filled.items()})


def fit_codes(df: DataFrame, cols, by=()) -> DataFrame:
    """Codes table ``(by..., column_name, value, code)``: distinct values coded 0..k-1 in code-point order."""
    group = [*by, "column_name"]
    placed = sliced(column_values(df, cols, by).distinct(), group, F.asc("value"))
    return (with_earlier(placed, group, F.asc("value"), code=F.lit(1))
            .select(*group, "value", F.col("code").cast("int").alias("code")))


def encode(df: DataFrame, codes: DataFrame, cols, by=()) -> DataFrame:
    """Replace each column's values by their codes; values unseen when fitting get code k.

    Nulls stay null.  Each column is a left join with its slice of the codes
    table; k, the slice's size, is one number per column and group of ``by``.
    """
    by = list(by)
    sizes = codes.groupBy("column_name", *by).agg(F.count(F.lit(1)).alias("k")).collect()
    for c in cols:
        mine = [r for r in sizes if r["column_name"] == c]
        if not mine:
            # Nothing was fitted: the column was missing everywhere.  A constant
            # code keeps the feature vector's shape and carries no signal.
            log.warning("column %s has no fitted codes (all values missing); coding it as 0", c)
            df = df.withColumn(c, F.lit(0))
            continue
        unseen = F.lit(0)
        for r in mine:
            same = [F.col(b) == r[b] for b in by]
            unseen = F.when(reduce(and_, same), F.lit(r["k"])).otherwise(unseen) if by else F.lit(r["k"])
        mapping = codes.where(F.col("column_name") == c).select(
            *[F.col(b).alias(f"_{b}") for b in by], F.col("value").alias("_value"), F.col("code").alias("_code"))
        same = [F.col(b) == F.col(f"_{b}") for b in by] + [F.col(c).cast("string") == F.col("_value")]
        code = F.when(F.col(c).isNotNull(), F.coalesce("_code", unseen)).cast("int")
        df = df.join(mapping, reduce(and_, same), "left").withColumn(c, code).drop(*mapping.columns)
    return df


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    """Add ``out``: the features as an ordered ``array<double>``; nulls stay null elements."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))


def fit_scaler(df: DataFrame, col: str = "features", size: int = 16) -> tuple[list, list]:
    """Mean and population deviation of each array position over ``df`` (non-null values).

    A deviation of 0 (or undefined) becomes 1, so constant positions map to 0.
    """
    aggs = []
    for j in range(size):
        x = F.col(col)[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_pop(x).alias(f"s{j}")]
    row = df.agg(*aggs).collect()[0]
    means = [row[f"m{j}"] if row[f"m{j}"] is not None else 0.0 for j in range(size)]
    devs = [row[f"s{j}"] if row[f"s{j}"] not in (None, 0.0) else 1.0 for j in range(size)]
    return means, devs


def scale(df: DataFrame, means, devs, col: str = "features", out: str = "features_scaled") -> DataFrame:
    """Add ``out``: ``(x_j - mean_j) / dev_j`` per position; nulls stay null."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in devs])
    return df.withColumn(out, F.transform(F.col(col), lambda x, i: (x - m[i]) / s[i]))


def balanced_weights(train: DataFrame, label: str = "readmitted") -> DataFrame:
    """Per class: train rows ``n`` and weight ``n_train / (2 n)``."""
    from pyspark.sql import Window
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (total / (2.0 * F.col("n"))).alias("weight"))


def positive_weight(train: DataFrame, label: str = "readmitted") -> DataFrame:
    """Negative-to-positive ratio of the training rows (null without positives)."""
    y = F.col(label)
    return train.agg(F.count_if(y == 0).alias("n_negative"), F.count_if(y == 1).alias("n_positive")) \
        .select("n_negative", "n_positive",
                F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive")).alias("ratio"))
