"""Parquet sinks and catalog publishing.

Outputs are replaced, never appended: each sink writes with ``mode("overwrite")`` to a
dataset folder that the job owns.  Catalog names and locations are quoted, so names with
spaces, dashes or quotes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators.value import VALUED_COLUMNS

SCORED_COLUMNS = VALUED_COLUMNS + ("kc_monetary_value",)


def quote_ident(name: str) -> str:
    """A SQL identifier in backticks, with embedded backticks doubled."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the dataset at ``path`` with ``df``.

    With partition columns, rows are sorted by them inside each task (no shuffle), so a task
    writes one file per value it holds and a value owning most rows is still written by
    many tasks in parallel.
    """
    writer_df = df.sortWithinPartitions(*partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder, as Spark resolves it when writing.  The catalog
    would look for a relative path in its own warehouse."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(context._jsc.hadoopConfiguration())
    return system.makeQualified(location).toString()


def publish_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register the Parquet data at ``path`` as external table ``database.table``.

    Creates the database when absent.  An existing registration is dropped first (for an
    external table that removes only the catalog entry, never the files) and recreated over
    ``path``, so the table always shows exactly the folder's current rows and schema.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    name = table_name(database, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING PARQUET LOCATION {sql_string(absolute_path(spark, path))}")
    spark.sql(f"REFRESH TABLE {name}")
    return name


def publish_scored(scored: DataFrame, database: str, table: str, path: str) -> DataFrame:
    """Write scored customers to ``path`` and publish them; returns the catalog table."""
    spark = scored.sparkSession
    write_parquet(scored.select(*SCORED_COLUMNS), path)
    return spark.table(publish_table(spark, database, table, path))


def write_partitioned_by_segment(scored: DataFrame, path: str) -> DataFrame:
    """Write scored customers with one folder per segment; returns the data read back with
    the scored column order (readers can load a single ``kc_monetary_value=<n>`` folder)."""
    spark = scored.sparkSession
    write_parquet(scored.select(*SCORED_COLUMNS), path, ["kc_monetary_value"])
    back = spark.read.parquet(path)
    return back.select(
        *[c for c in SCORED_COLUMNS if c != "kc_monetary_value"],
        F.col("kc_monetary_value").cast("int").alias("kc_monetary_value"),
    )


def audit_published(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Describe a published table: position, name, catalog type and non-NULL count per column.

    Checks that the database and table are listed in the catalog, takes the column types
    from the catalog, and counts non-NULL values by reading the table's files back (one
    aggregate pass).
    """
    databases = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    if database not in databases:
        raise ValueError(f"database {database!r} is not in the catalog")
    tables = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {quote_ident(database)}").collect()}
    if table not in tables:
        raise ValueError(f"table {table!r} is not in database {database!r}")
    columns = spark.catalog.listColumns(table_name(database, table))
    location = next(
        r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}").collect()
        if r["col_name"] == "Location"
    )
    files = spark.read.parquet(location)
    counts = files.agg(*[F.count(F.col(quote_ident(c.name))).alias(f"n{i}")
                         for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))
