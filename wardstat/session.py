"""Spark session settings suited to the study's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# runtime sizes (so only small sides get broadcast), coalesces small shuffle
# partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardstat",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the study's settings.

    On a cluster pass no master and size ``spark.sql.shuffle.partitions`` and
    ``spark.sql.files.maxPartitionBytes`` for the data; locally pass
    ``master="local[*]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
