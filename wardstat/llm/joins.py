"""Joins whose key may be shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16
#: Keys that are dealt out where the others are not; any other key has less than this part of all rows.
CROWDED = 1000


def spread_join(many: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, dealing the rows of one key out to ``SPREAD`` tasks.

    ``few`` holds a key once and is repeated for each task; ``many`` is dealt
    out by a hash of its column ``by``.  No task gets more than about one
    sixteenth of a key's rows.
    """
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), F.col(by)), F.lit(SPREAD)).cast("int"))
    copies = few.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(SPREAD)])))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def crowded_join(many: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Like :func:`spread_join`, but only the keys with most rows in ``many`` are dealt out and repeated.

    ``many`` is read twice, so it should be cheap to read; ``few`` hardly grows.
    """
    crowded = F.broadcast(many.groupBy(key).count().where("count > 1").orderBy(F.desc("count"), key).limit(CROWDED)
                          .select(key, F.lit(SPREAD).alias("_parts")))
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(by)), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = many.join(crowded, key, "left").withColumn("_part", part).drop("_parts")
    copies = (few.join(crowded, key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts"))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
