"""Test helpers: a local Spark session and a comparison with reference SQL.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

TABLES = ("encounters", "readmissions", "risk_scores", "encounter_lines", "documents")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_session() -> SparkSession:
    """A local session for tests; a scratch checkpoint folder only when none is configured."""
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


def _norm(value):
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2 ** 53:
            return int(value)
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, bool):
        return int(value)
    return value


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """The Spark result equals the reference SQL's rows, ignoring row order."""
    got = df.toPandas()
    want = run_sql(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), (len(g), len(w))
    mismatch = [(a, b) for a, b in zip(g, w) if a != b]
    if mismatch:
        a, b = mismatch[0]
        diff = {got.columns[i]: (x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y}
        raise AssertionError(f"{len(mismatch)} rows differ; first: key={a[:2]} {diff}")
