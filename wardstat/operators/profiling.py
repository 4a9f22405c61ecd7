"""Profiling operators: shapes, missing values, class balance, histograms,
box plots, crosstabs, correlations and modes.

Each returns a small DataFrame computed by grouped aggregation, so the work is
a partial (map-side) aggregate plus a shuffle of partial results.  Joins of
the data with per-group statistics (one row per group) are left to adaptive
execution, which broadcasts the statistics once it has measured them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.operators.ordered import sliced, with_earlier

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(stages) -> DataFrame:
    """Row and column counts of each ``(stage, df)`` pair, one row per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("stage"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, with the row count, one row per column."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_null"))
                     for i, c in enumerate(df.columns)])
    return agg.select(F.inline(rows), F.col("_n").alias("n_rows"))


def class_distribution(df: DataFrame, label: str = "readmitted") -> DataFrame:
    """Count and share of each class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    return counts.select(label, "n", (F.col("n") / total).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def split_quotas(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class for an exact stratified split.

    ``n_test = ceil(test_fraction * n)``; class c gets ``floor(n_c * n_test / n)``
    and the leftover rows go one per class by largest remainder, ties to the
    lower label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    n_test = math.ceil(test_fraction * n)
    base = {c: (k * n_test) // n for c, k in class_counts.items()}
    rem = {c: (k * n_test) % n for c, k in class_counts.items()}
    left = n_test - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def histogram_by_class(df: DataFrame, col: str, label: str = "readmitted", bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``col`` per class, each class over its own range.

    Bin k holds ``[lo + k*w, lo + (k+1)*w)``, the last bin also ``hi``; a
    constant class widens to ``lo - 0.5 .. hi + 0.5``.  Empty bins are kept.
    """
    x = F.col(col).cast("double")
    vals = df.select(F.col(label), x.alias("_x")).where(F.col("_x").isNotNull())
    stats = (vals.groupBy(label).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
             .select(label,
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                     F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    lo, w = F.col("_lo"), F.col("_w")
    k0 = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("_x") - lo) / w).cast("int")))
    k1 = F.when(F.col("_x") < lo + k0 * w, k0 - 1).otherwise(k0)
    k = F.when((k1 < bins - 1) & (F.col("_x") >= lo + (k1 + 1) * w), k1 + 1).otherwise(k1)
    counts = (vals.join(F.broadcast(stats), label)  # one row per class
              .groupBy(label, k.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = stats.select(label, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [label, "bin"], "left")
            .select(label, "bin",
                    (lo + F.col("bin") * w).alias("bin_start"),
                    (lo + (F.col("bin") + 1) * w).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def exact_quantiles(vals: DataFrame, by: str, value: str, shares) -> DataFrame:
    """``by`` and ``_q``, the linearly interpolated quantiles of ``value`` in each group.

    Values are counted, and the ranks sought are looked up along the running
    count, so no task holds all distinct values of a group.
    """
    up = F.asc(value)
    counts = sliced(vals.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n")), [by], up)
    total = counts.groupBy(by).agg((F.sum("_n") - 1).alias("_last"))
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * F.col("_last")).alias("at")) for i, p in enumerate(shares)])
    sought = total.select(by, F.inline(places)).select(
        by, "i", "at", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))
    # One row per group and share, or two.
    found = (with_earlier(counts, [by], up, _before=F.col("_n")).withColumnRenamed(by, "_by")
             .join(F.broadcast(sought), F.col(by).eqNullSafe(F.col("_by"))
                   & F.col("rank").between(F.col("_before"), F.col("_before") + F.col("_n") - 1)))
    part = F.when(F.col("at") == F.col("rank"), F.lit(1.0)).otherwise(1 - F.abs(F.col("at") - F.col("rank")))
    return (found.groupBy(by, "i").agg(F.sum(part * F.col(value)).alias("_v"))
            .groupBy(by).agg(F.sort_array(F.collect_list(F.struct("i", "_v")))["_v"].alias("_q")))


def box_stats(df: DataFrame, col: str, by: str = "readmitted") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and the outlier count per group."""
    x = F.col(col).cast("double")
    vals = df.select(F.col(by), x.alias("_x")).where(F.col("_x").isNotNull())
    q = (exact_quantiles(vals, by, "_x", QUARTILES)
         .select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    # A value lies below the low whisker exactly when it lies below the low
    # fence (and likewise above), so one pass gives whiskers and outliers.
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return (vals.join(F.broadcast(q), by)  # one row per class
            .groupBy(by, "q1", "median", "q3")
            .agg(F.min(F.when(F.col("_x") >= low_fence, F.col("_x"))).alias("_lo"),
                 F.max(F.when(F.col("_x") <= high_fence, F.col("_x"))).alias("_hi"),
                 F.count_if((F.col("_x") < low_fence) | (F.col("_x") > high_fence)).alias("n_outliers"))
            .select(by, "q1", "median", "q3",
                    F.least(F.col("q1"), F.col("_lo")).alias("whisker_low"),
                    F.greatest(F.col("q3"), F.col("_hi")).alias("whisker_high"),
                    "n_outliers"))


def approx_box_stats(df: DataFrame, col: str, by: str = "readmitted", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from a mergeable sketch; the count is exact.

    Each returned quartile is a data value whose rank is within ``n/accuracy``
    of the exact rank.
    """
    x = F.col(col).cast("double")
    vals = df.select(F.col(by), x.alias("_x")).where(F.col("_x").isNotNull())
    q = F.percentile_approx("_x", list(QUARTILES), accuracy)
    return (vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def crosstab(df: DataFrame, row: str, label: str = "readmitted", classes=(0, 1)) -> DataFrame:
    """Counts of each non-null ``row`` value per class, zeros filled in."""
    return (df.where(F.col(row).isNotNull()).groupBy(row)
            .agg(*[F.count_if(F.col(label) == c).alias(f"n_{c}") for c in classes]))


def correlation_long(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, over pairwise-complete rows.

    Null when fewer than two complete rows exist or either side is constant.
    One aggregate pass computes every pair.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(ya, xb).alias(f"n_{i}_{j}"), F.regr_sxy(ya, xb).alias(f"sxy_{i}_{j}"),
                     F.regr_sxx(ya, xb).alias(f"sxx_{i}_{j}"), F.regr_syy(ya, xb).alias(f"syy_{i}_{j}")]
    stats = df.agg(*aggs)

    def r(i: int, j: int) -> Column:
        i, j = min(i, j), max(i, j)
        n, sxy = F.col(f"n_{i}_{j}"), F.col(f"sxy_{i}_{j}")
        sxx, syy = F.col(f"sxx_{i}_{j}"), F.col(f"syy_{i}_{j}")
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
        return F.when(ok, value)

    rows = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r(i, j).alias("r"))
                     for i, a in enumerate(cols) for j, b in enumerate(cols)])
    return stats.select(F.inline(rows))


def column_values(df: DataFrame, cols, by=()) -> DataFrame:
    """``column_name`` and ``value`` of every non-null cell of ``cols``, with the columns ``by``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*by, F.inline(cells)).where(F.col("value").isNotNull())


def column_modes(df: DataFrame, cols, by=()) -> DataFrame:
    """Most frequent non-null value of each column, within each group of ``by``; ties to the smallest value.

    Without groups, an all-null column gives a null mode and count 0.
    """
    cols, by = list(cols), list(by)
    counts = column_values(df, cols, by).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = (counts.groupBy(*by, "column_name")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("_b"))
            .select(*by, "column_name", F.col("_b.value").alias("mode"), (-F.col("_b.neg_n")).alias("n")))
    if by:
        return best
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return (names.join(F.broadcast(best), "column_name", "left")
            .select("column_name", "mode", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def approx_distinct_by_period(df: DataFrame, time_col: str, id_col: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct non-null ids per calendar year (HyperLogLog++)."""
    return (df.groupBy(F.year(time_col).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(id_col, rsd).alias("n_patients")))
