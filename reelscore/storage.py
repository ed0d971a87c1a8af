"""Where jobs write: the shared folder the cluster names for checkpoints.

Jobs that must persist something (a feature table, split files, a fitted
model, a streaming sink) write below the session's checkpoint folder unless
the caller passes an explicit path.  That folder is the one the cluster shares
between executors (``spark.checkpoint.dir``), never a machine-local temporary
folder.  File-system calls go through Hadoop's ``FileSystem`` so the same code
works for ``file:``, ``hdfs:`` and object-store paths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder set on the running context.  Raises when the
    session has none, instead of guessing a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors or pass an explicit output path"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/reelscore/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for intermediate tables, deleted when the block ends.

    What the block returns must not read from it any more.
    """
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        fs, p = _fs_and_path(spark, path)
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def save_table(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Reading back cuts the lineage: later steps start from the stored files,
    and a lost executor recomputes nothing before this point.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


VERSION_PREFIX = "v="


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, if any.

    A version counts once Spark's committer has written its ``_SUCCESS``
    marker, so a reader never sees a half-written version.
    """
    versions = [d for d in list_subdirs(spark, table_dir) if d.startswith(VERSION_PREFIX)]
    for name in sorted(versions, reverse=True):
        path = f"{table_dir.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_versioned(spark: SparkSession, table_dir: str, schema=None):
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def commit_version(df, table_dir: str):
    """Write ``df`` as the next version of the table at ``table_dir`` and
    return the stored copy.  Earlier versions stay readable."""
    spark = df.sparkSession
    current = latest_version(spark, table_dir)
    n = int(current.rsplit(VERSION_PREFIX, 1)[1]) + 1 if current else 1
    return save_table(df, f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{n:06d}")
