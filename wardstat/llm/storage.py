"""Intermediate tables on shared storage, to cut the lineage of long jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wardstat.sources.store import work_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared work folder and read it back.

    What follows starts from the written table, so a lost executor never
    sends the job back to the input.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
