"""Shared storage for intermediate results.

Multi-pass operators cut their lineage by writing intermediate tables to reliable shared
storage: the folder the cluster names in ``spark.checkpoint.dir``.  A lost executor then
costs a re-read, not a recomputation from the raw lines, and later passes read a small
materialized table instead of re-running the whole plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session (error if none is set)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/custvalue/{name}-{uuid.uuid4().hex}"


_to_delete: ContextVar[list[str] | None] = ContextVar("to_delete", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes within this block, once it ends.

    For jobs that have written their results by then: whatever is still computed from these tables
    later would fail.
    """
    written: list[str] = []
    token = _to_delete.set(written)
    try:
        yield
    finally:
        _to_delete.reset(token)
        context = spark.sparkContext
        for path in written:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from the
    written copy.

    Parquet (columnar, compressed, written in parallel by every task) is much cheaper to
    write and read back than serialized checkpoint rows, and it cuts the lineage the same way.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if (written := _to_delete.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
