"""Session-level helpers: the shared checkpoint folder and tables written to it.

Jobs never create their own session; they take the caller's.  Lineage of
iterative jobs is cut with reliable checkpoints written under the folder the
cluster names in ``spark.checkpoint.dir``; only when that setting is absent
on a local master does a job pick a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="hopcart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/hopcart/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and read back from a new folder under the shared checkpoint root."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def replace_table(df: DataFrame, path: str) -> str | None:
    """Put ``df``, which may read from ``path``, in the place of the table there.

    The new version is written beside the table in full before two renames switch to it, so a run that
    stops earlier leaves the stored table as it was.  The version before stays under its own name, which
    is returned; null if there was none.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}-new-{mark}")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    store = jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    before = f"{path}-before-{mark}" if store.exists(jvm_path(path)) else None
    if before is not None:
        store.rename(jvm_path(path), jvm_path(before))
    if not store.rename(jvm_path(f"{path}-new-{mark}"), jvm_path(path)):
        raise OSError(f"could not put {path}-new-{mark} in its place")
    return before


class OwnTable:
    """A table that one run replaces again and again.

    Of the versions that this run wrote, the one before the last stays for those who are reading it, and
    older ones are deleted.  The version that the run found stays too.
    """

    def __init__(self, path: str):
        self.path = path
        self._written = False
        self._own_before: str | None = None

    def replace(self, df: DataFrame) -> None:
        before = replace_table(df, self.path)
        if self._own_before is not None:
            spark = df.sparkSession
            old = spark._jvm.org.apache.hadoop.fs.Path(self._own_before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self._own_before = before if self._written else None
        self._written = True
