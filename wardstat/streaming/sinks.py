"""Stream sources and idempotent sinks for micro-batch jobs.

The sink writes each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a restart replaces its own earlier
output instead of adding to it: with the query's checkpoint this makes the
sink exactly-once.  :class:`UpsertLog` keeps rows keyed by columns; the
newest batch's row wins, or the one that a rule of its own picks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardstat.operators.cleaning import keep_best
from wardstat.sources.store import _jvm_fs, path_exists, work_dir
from wardstat.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its files.

    A table stored as a folder streams the folder's files; one stored as a
    single file streams its parent folder filtered to that file.  New files
    that land later are picked up by the next run.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    fs, hpath = _jvm_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rstrip("/").rpartition("/")[2]).parquet(
        path.rstrip("/").rpartition("/")[0])


def stream_home(spark: SparkSession, job: str, sources) -> str:
    """Folder of a streaming job's checkpoint and tables, fixed per job and source locations."""
    digest = hashlib.sha256("|".join([job, *sorted(sources)]).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/{job}/{digest}"


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source sets, then stop.

    Keyed state is kept in RocksDB, on disk, so it may outgrow an executor's memory.
    """
    conf = SparkSession.active().conf
    earlier = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, earlier)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


class UpsertLog:
    """A keyed table kept as one folder per micro-batch; the newest batch's row wins.

    With ``pick``, a function that picks the rows to keep from any set of rows,
    rows compete by their own values instead, and a stream needs no state to
    feed the table.  Picking in parts and then among the picked must equal
    picking at once.

    Every ``snapshot_every`` batches the current state is also written as a
    snapshot (``<path>_snapshots/upto=<batch>``); readers take the newest
    complete snapshot and only the batch folders after it, which partition
    pruning skips to, so reading does not grow with the number of batches.
    A replayed batch rewrites its own folder and snapshot.
    """

    def __init__(self, path: str, keys, schema: StructType, snapshot_every: int = 50, pick=None):
        self.path = path
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.pick = pick

    @property
    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schema.fieldNames())
        (self.pick(rows) if self.pick else rows).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            state = self.read(df.sparkSession, upto=batch_id)
            state.write.mode("overwrite").parquet(f"{self._snapshots}/upto={batch_id}")

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        fs, hpath = _jvm_fs(spark, self._snapshots)
        if not fs.exists(hpath):
            return None
        done = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                n = int(name.split("=", 1)[1])
                if upto is None or n < upto:
                    done.append(n)
        return max(done) if done else None

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Current rows; with ``upto``, the state after batch ``upto``."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        full = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        log = spark.read.schema(full).parquet(self.path)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        snap = self._latest_snapshot(spark, upto)
        if snap is not None:
            base = spark.read.schema(self.schema).parquet(f"{self._snapshots}/upto={snap}")
            log = log.where(F.col("batch_id") > snap).unionByName(
                base.withColumn("batch_id", F.lit(snap).cast("long")))
        if self.pick:
            return self.pick(log.select(*self.schema.fieldNames()))
        return keep_best(log, self.keys, [F.col("batch_id")]).select(*self.schema.fieldNames())
