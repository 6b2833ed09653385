"""Parquet readers for purchase lines, accounts, rule models and markets, under declared
schemas.

Declaring the schema (instead of trusting each file footer) keeps the job's types stable
across landed files and lets Spark prune every column the plan does not use.  Parquet column
names are matched case-insensitively (Spark's default), so ``customerid`` in a file still
reads as ``CustomerID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The four columns the valuation reads, in the order the jobs use them.
PURCHASE_COLUMNS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice")

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("signup_channel", T.StringType()),
        T.StructField("acquired_at", T.TimestampNTZType()),
        T.StructField("acquisition_cost", T.DoubleType()),
        T.StructField("account_status", T.StringType()),
    ]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("lower_closed", T.BooleanType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("upper_closed", T.BooleanType()),
        T.StructField("accepts_null", T.BooleanType()),
    ]
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("discount_rate", T.DoubleType()),
        T.StructField("retention_rate", T.DoubleType()),
        T.StructField("expected_lifetime_years", T.DoubleType()),
        T.StructField("acquisition_cost", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table.

    Works for local folders and object-store URIs alike.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """All nine purchase-line columns from a Parquet file or folder (local or object store)."""
    return spark.read.schema(PURCHASE_LINE_SCHEMA).parquet(path)


def scan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Only the four columns the valuation uses, typed, every row kept (NULLs included).

    Files with the declared types, integers of any width included, are read under the declared
    schema.  Files with other usable types (a decimal quantity, a local timestamp) are read as
    stored and cast; a quantity that is not a whole number stops the run.
    """
    schema = T.StructType([f for f in PURCHASE_LINE_SCHEMA.fields if f.name in PURCHASE_COLUMNS])
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    whole = lambda kind: T.LongType() if isinstance(kind, _INTEGER) else kind
    if all(whole(stored.get(f.name.lower())) == f.dataType for f in schema.fields):
        return spark.read.schema(schema).parquet(path).select(*PURCHASE_COLUMNS)
    return with_purchase_columns(spark.read.parquet(path))


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path)


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULE_SCHEMA).parquet(path)


def read_markets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MARKET_SCHEMA).parquet(path)


_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_USABLE = {
    "CustomerID": _INTEGER + (T.StringType,),
    "InvoiceDate": (T.TimestampType, T.TimestampNTZType, T.DateType),
    "Quantity": _NUMERIC,
    "UnitPrice": _NUMERIC,
}


def _schema_rows(schema: T.StructType) -> list[tuple[str, bool, str | None, bool]]:
    by_name = {f.name.lower(): f for f in schema.fields}
    rows = []
    for name in PURCHASE_COLUMNS:
        field = by_name.get(name.lower())
        if field is None:
            rows.append((name, False, None, False))
        else:
            usable = isinstance(field.dataType, _USABLE[name])
            rows.append((name, True, field.dataType.simpleString().lower(), usable))
    return rows


def require_purchase_columns(schema: T.StructType) -> None:
    """Raise ``ValueError`` naming every required column that is missing or unusable."""
    bad = [(n, t) for n, found, t, ok in _schema_rows(schema) if not ok]
    if bad:
        details = ", ".join(f"{n} ({'missing' if t is None else 'type ' + t})" for n, t in bad)
        raise ValueError(f"purchase input cannot be valued; bad columns: {details}")


def input_schema_check(spark: SparkSession, path: str) -> DataFrame:
    """One row per required purchase column: found, its type name and whether it is usable.

    Only the Parquet footers are read (no data is scanned).
    """
    schema = spark.read.parquet(path).schema
    out = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("found", T.BooleanType(), False),
            T.StructField("data_type", T.StringType(), True),
            T.StructField("usable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(_schema_rows(schema), out)


def with_purchase_columns(df: DataFrame) -> DataFrame:
    """Project any DataFrame holding the purchase columns onto the four typed columns."""
    quantity = F.col("Quantity")
    if not isinstance(df.select(quantity).schema[0].dataType, _INTEGER):
        message = F.concat(F.lit("Quantity is not a whole number: "), quantity.cast("string"))
        quantity = F.when(quantity % 1 != 0, F.raise_error(message)).otherwise(quantity)
    return df.select(
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("InvoiceDate").cast("timestamp_ntz").alias("InvoiceDate"),
        quantity.cast("bigint").alias("Quantity"),
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
    )
