"""Shared-storage helpers: the work folder, input fingerprints, written tables.

Long jobs cut their lineage by writing intermediate tables (the cohort, the
model input, fitted models) into the shared folder named by the session's
``spark.checkpoint.dir``.  A table is stored under a fingerprint of the inputs
and settings that produced it, so a later job with the same inputs reads it
instead of recomputing, and a job over changed inputs never sees stale data.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The file in a published table's folder that names its current version.
POINTER = "CURRENT"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this library's tables, under the checkpoint dir.

    The folder comes from the session: ``spark.checkpoint.dir`` or the
    SparkContext's checkpoint dir.  When neither is set, a local-mode session
    (one machine, so a local folder is shared by all tasks) gets a fresh
    scratch folder; on a cluster the job fails with a clear message.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-local-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) that all executors can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/wardstat"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: list[str], settings: dict | None = None) -> str:
    """A short digest of every input file's path, size and time, and of the settings."""
    parts = []
    for path in sorted(paths):
        fs, hpath = _jvm_fs(spark, path)
        if fs.exists(hpath):
            files, found = fs.listFiles(hpath, True), []
            while files.hasNext():
                status = files.next()
                found.append([status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())])
            parts.append([path, sorted(found)])
        else:
            parts.append([path, None])
    blob = json.dumps([parts, settings or {}], sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _jvm_fs(spark, src)
    _, hdst = _jvm_fs(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that this run made."""
    fs, hpath = _jvm_fs(spark, path)
    fs.delete(hpath, True)


def written(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` as a table of its own in the work folder, read back, and its path, for the caller to ``delete``.

    What follows starts from the written table, so a lost executor never sends
    the job back to the input.
    """
    path = f"{work_dir(df.sparkSession)}/scratch/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _jvm_fs(spark, path)
    fs.mkdirs(hpath)


def published_path(spark: SparkSession, path: str) -> str | None:
    """The folder of the version of table ``path`` that readers should see, or None before the first one."""
    pointer = f"{path.rstrip('/')}/{POINTER}"
    if not path_exists(spark, pointer):
        return None
    return f"{path.rstrip('/')}/{spark.read.text(pointer, wholetext=True).first()[0]}"


def publish_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of table ``path`` and return it as read back.

    Each version is a folder of its own; one small file names the current one
    and is replaced in a single rename once all rows are written.  A writer that
    stops at any step leaves the earlier version current and readable.  Earlier
    versions stay for readers that still use them; how long is up to the
    storage's retention policy.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version = f"_version-{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{path}/{version}")
    fs, draft = _jvm_fs(spark, f"{path}/{version}.{POINTER}")
    out = fs.create(draft, False)
    out.write(bytearray(version.encode()))
    out.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}"), options)
    return spark.read.format(fmt).load(f"{path}/{version}")


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table written by :func:`publish_table`."""
    current = published_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no version of {path} has been published")
    return spark.read.format(fmt).load(current)


def materialize(spark: SparkSession, name: str, fingerprint: str, build, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` for ``fingerprint``, building and writing it first if absent.

    ``build`` is a function returning the DataFrame.  The written copy cuts
    the lineage of everything downstream, so a lost executor only recomputes
    from the stored table.
    """
    path = f"{work_dir(spark)}/tables/{name}/{fingerprint}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df = build()
        parent = path.rpartition("/")[0]
        staging = f"{parent}/.{fingerprint}.{uuid.uuid4().hex[:12]}.staging"
        _mkdirs(spark, parent)
        try:
            df.write.mode("errorifexists").format(fmt).save(staging)
        except Exception:
            if path_exists(spark, staging):
                delete(spark, staging)
            raise
        if not rename(spark, staging, path):
            # Another run published the same table first; its copy is identical.
            delete(spark, staging)
    return spark.read.format(fmt).load(path)


def stored_path(spark: SparkSession, kind: str, name: str, fingerprint: str) -> str:
    """Location of a stored artefact (model, encoding, stream) for ``fingerprint``."""
    return f"{work_dir(spark)}/{kind}/{name}/{fingerprint}"
