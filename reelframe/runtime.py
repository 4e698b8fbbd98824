"""Where jobs keep intermediate and published tables.

Lineage is cut by writing to the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), never to a
machine-local temporary folder. Only a local-mode session without that setting
gets a private folder of its own, which suits tests and single-machine use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_to_release: ContextVar[list[str] | None] = ContextVar("_to_release", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        named = tempfile.mkdtemp(prefix="reelframe-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", named)
    sc.setCheckpointDir(named)
    return (sc.getCheckpointDir() or named).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    if (folders := _to_release.get()) is not None:
        folders.append(path)
    return path


@contextmanager
def intermediates_released(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that jobs called in this block make under the checkpoint root, once it ends.

    These hold intermediate tables, and output for which a job was given no
    path. Results are read from those folders, so store them inside the block. Folders
    that other threads make, or that were made earlier, stay.
    """
    folders: list[str] = []
    token = _to_release.set(folders)
    try:
        yield
    finally:
        _to_release.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def default_parallelism(spark: SparkSession) -> int:
    """Shuffle parallelism the session is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write a result once to a fresh folder under the checkpoint root and read it back.

    Used where a costly result feeds several branches of a plan: it is then
    computed once, and the plan that reads it no longer carries its lineage,
    so a lost executor does not recompute it either. ``compression`` names a
    Parquet codec other than the session's, for large texts.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
