"""A folder of immutable table versions with a commit log.

Plain Parquet cannot be overwritten while it is being read, which a merge needs (the new
contents are computed from the old).  Each commit therefore writes a new version folder,
then appends one row to a small Parquet log; readers take the highest logged version.  A
commit that fails before its log row is written leaves the previous version current, and
retrying it overwrites the unfinished folder, so a stopped job can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        log = self.log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame | None:
        version = self.current_version()
        return None if version is None else self.spark.read.parquet(self.version_path(version))

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def commit(self, df: DataFrame, note: str = "", version: int | None = None) -> int:
        """Write ``df`` as the next version and make it current; returns the version.

        Appending the log row is the commit point: companion tables written under the same
        version number before it become visible together with it.
        """
        version = self.next_version() if version is None else version
        df.write.mode("overwrite").parquet(self.version_path(version))
        self.spark.createDataFrame(
            [(version, note)], "version INT, note STRING"
        ).withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(
            self.log_path
        )
        return version
