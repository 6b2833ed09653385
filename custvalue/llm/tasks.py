"""Running Python over Arrow batches on executors that may lack this package."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import custvalue

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    top = os.path.dirname(os.path.abspath(custvalue.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "custvalue.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
    _sent_to.add(context.applicationId)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """``df.mapInArrow`` with this package available to ``function``."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)
