"""Readers for the study's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.sources.store import path_exists

ENCOUNTERS = "encounters"
READMISSIONS = "readmissions"
RISK_SCORES = "risk_scores"
ENCOUNTER_LINES = "encounter_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_first_available(spark: SparkSession, locations, fmt: str = "parquet", **options) -> DataFrame:
    """Read the first location that exists, falling back in order when one is missing.

    A location is a path, read as ``fmt``, or a pair of a path and the function
    of ``(spark, path)`` that reads it, so sources of different kinds can stand
    in one list.  Later locations are not read.  A location that exists but
    cannot be read raises, as does a list in which no location exists.
    """
    sources = [place if isinstance(place, tuple) else (place, None) for place in locations]
    for path, reader in sources:
        if path_exists(spark, path):
            return reader(spark, path) if reader else spark.read.format(fmt).options(**options).load(path)
    raise FileNotFoundError(f"none of the sources exists: {[path for path, _ in sources]}")
