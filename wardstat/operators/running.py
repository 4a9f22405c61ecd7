"""Running totals over an ordered column without a single-partition window.

A window ordered over a whole group sends the group to one task.  Here the
order column is cut into value ranges first: totals per range are small and
get prefix sums, and each range is summed in its own task.  The result equals
a direct running sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 200_000


def running_sums(df: DataFrame, part, order: str, cols, ranges: int | None = None,
                 tiebreak=()) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same ``part`` with ``order`` <= this row's.

    ``order`` (then ``tiebreak`` columns) must be distinct within each
    ``part`` group: aggregate first, or break ties with a key.
    ``ranges`` sets how many value ranges split each group; by default it
    grows with the row count so that one range holds about 200,000 rows.
    """
    part = [part] if isinstance(part, str) else list(part)
    cols = list(cols)
    x = F.col(order).cast("double")
    # One small aggregate gives the row count and the value span; the span is
    # shared by all groups (any monotone value-to-range map works per group),
    # so no join of the rows with per-group bounds is needed.
    n, lo, hi = df.agg(F.count(F.lit(1)), F.min(x), F.max(x)).collect()[0]
    if ranges is None:
        ranges = max(64, math.ceil((n or 0) / ROWS_PER_RANGE))
    span = (hi - lo) if lo is not None and hi is not None else 0.0
    if span > 0:
        rng = F.least(F.lit(ranges - 1), F.floor((x - F.lit(lo)) / F.lit(span) * ranges).cast("int"))
    else:
        rng = F.lit(0)
    ranged = df.withColumn("_r", F.coalesce(rng, F.lit(0)))
    totals = ranged.groupBy(*part, "_r").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    by_range = Window.partitionBy(*part).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_r", *[F.coalesce(F.sum(f"_t_{c}").over(by_range), F.lit(0))
                                           .alias(f"_o_{c}") for c in cols])
    inside = Window.partitionBy(*part, "_r").orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(offsets, part + ["_r"])
            .select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}")
                                   for c in cols]))
