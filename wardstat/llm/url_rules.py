"""Allowing or blocking web pages by rules on host and path.

A rule such as ``example.com/en/`` holds for a host with all its subdomains
and for paths that start with its path; the longest fitting rule decides.

With the labels of the host reversed, a rule becomes a prefix, and the keys
that start with a prefix form an interval in sorted order.  Rules and urls are
therefore sorted together and read once: the rules whose interval is open form
a stack, since prefixes nest, and its top decides.  A url takes part once for
each parent domain that rules may name.

The sorted order is cut at sampled keys, so that buckets hold about equally
many urls even if most are from one host; a rule goes to every bucket that its
interval touches.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.storage import saved
from wardstat.sources.tables import read_table

#: Rules of the standard web crawl, as (host and path, verdict).
CRAWL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
               ("net/es/", "block"), ("net/fr/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sampled keys for each cut; more of them make buckets more even.
SAMPLES_PER_CUT = 50
LAST = chr(0x10FFFF)


def url_parts(url: str = "url") -> tuple:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    rest = F.when(F.locate("://", F.col(url)) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _sort_key(labels, path):
    """Reversed host labels, then the path; no rule's host can run on into another's label."""
    return F.concat(F.array_join(F.reverse(labels), "\x01"), F.lit("\x02"), path)


def _cuts(keys: DataFrame, buckets: int) -> list[str]:
    """Keys that cut the sorted order into buckets, from a sample bounded by their number."""
    n = keys.count()
    share = min(1.0, buckets * SAMPLES_PER_CUT / max(n, 1))
    sample = sorted(r[0] for r in keys.sample(share, seed=7).select("_key").limit(2 * buckets * SAMPLES_PER_CUT).collect())
    return sorted({sample[len(sample) * i // buckets] for i in range(1, buckets)}) if sample else []


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that decides and its ``verdict`` for each url.

    ``rules`` has ``rule`` (host, then path) and ``verdict``.  Of fitting rules
    the longest wins, of equally long ones that with the longer host.  Without
    a fitting rule, ``rule`` is null and the verdict is ``default``.  Each row of
    ``pages`` gives one row, also where keys are null or repeated.
    """
    host, path = url_parts(url)
    listed = (rules.where("rule is not null")
              .select("rule", "verdict", F.substring_index("rule", "/", 1).alias("_host"))
              .withColumn("_labels", F.split("_host", r"\."))
              .withColumn("_key", _sort_key(F.col("_labels"), F.expr("substring(rule, length(_host) + 1)")))
              .groupBy("_key").agg(F.min_by(F.struct("rule", "verdict", "_host"), "verdict").alias("_r"),
                                   F.max(F.size("_labels")).alias("_depth")))
    depth = listed.agg(F.max("_depth")).first()[0] or 1
    parts = pages.select(F.monotonically_increasing_id().alias("_id"), F.col(key).alias("_page"),
                         host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    probes = saved(parts.withColumn("_n", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))))
                   .withColumn("_key", _sort_key(F.slice(labels, -F.col("_n"), F.col("_n")), F.col("path")))
                   # A tail that differs by row lets one very common url spread over buckets.
                   .withColumn("_key", F.concat("_key", F.lit("\x00"), F.hex(F.xxhash64("_id"))))
                   .select("_id", "_page", "host", "path", "_key"))
    buckets = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(probes, buckets)

    @F.pandas_udf("int")
    def bucket(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(cuts, k)).astype("int32")

    nothing, page_type = F.lit(None), parts.schema["_page"].dataType.simpleString()
    ranged = probes.select(bucket("_key").alias("_bucket"), "_key", "_id", "_page", "host", "path",
                           nothing.cast("string").alias("rule"), nothing.cast("string").alias("verdict"),
                           F.lit(0).alias("_weight"))
    opened = (listed.select("_key", "_r.*")
              .withColumn("_bucket", F.explode(F.sequence(bucket("_key"), bucket(F.concat("_key", F.lit(LAST))))))
              .select("_bucket", "_key", nothing.cast("long").alias("_id"), nothing.cast(page_type).alias("_page"),
                      nothing.cast("string").alias("host"), nothing.cast("string").alias("path"), "rule", "verdict",
                      (F.length("rule") * 1000 + F.length("_host")).alias("_weight")))

    def sweep(batches):
        at, stack = None, []
        for batch in batches:
            rows = {name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
            found = []
            for i, (here, k, rule) in enumerate(zip(rows["_bucket"], rows["_key"], rows["rule"])):
                if here != at:
                    at, stack = here, []
                while stack and not k.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((k, rule, rows["verdict"][i], rows["_weight"][i]))
                found.append(stack[-1][1:] if stack else (None, None, 0))
            urls = pa.array([r is None for r in rows["rule"]])
            rule, verdict, weight = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["_id", "_page", "host", "path"]).columns, pa.array(rule, pa.string()),
                 pa.array(verdict, pa.string()), pa.array(weight, pa.int32())],
                ["_id", "_page", "host", "path", "rule", "verdict", "_weight"]).filter(urls)

    swept = (ranged.unionByName(opened).repartition(buckets, "_bucket")
             .sortWithinPartitions("_bucket", "_key")
             .mapInArrow(sweep, f"_id long, _page {page_type}, host string, path string, rule string, verdict string, _weight int"))
    best = swept.groupBy("_id", "_page", "host", "path").agg(F.max_by(F.struct("rule", "verdict"), "_weight").alias("_best"))
    return best.select(F.col("_page").alias(key), "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
