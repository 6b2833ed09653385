"""Purchase-feed messages: redelivery collapse, payload validation and typed lines.

A message payload is one purchase line as a JSON object.  Payloads are parsed with Spark's
variant type (``try_parse_json``), which keeps each field's JSON type, so a number and a
quoted number can be told apart without any Python.  A payload is good when it is one
complete object whose ``InvoiceNo`` and ``StockCode`` are strings, ``Quantity`` an integer
(a quoted integer counts), ``UnitPrice`` a number and ``InvoiceDate`` a time written as
``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm``.  ``CustomerID``,
``Description`` and ``Country`` are optional; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

FEED_LINE_COLUMNS = (
    "event_id",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "arrived_at",
)

QUARANTINE_COLUMNS = ("event_id", "reason", "payload", "arrived_at")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the smallest (arrived_at, shard, seq).

    A redelivered event has a handful of copies, so this aggregation has no hot keys;
    each task pre-aggregates its copies before the shuffle.
    """
    first = F.min(F.struct("arrived_at", "shard", "seq", "payload")).alias("_first")
    return feed.groupBy("event_id").agg(first).select(
        "event_id",
        F.col("_first.shard").alias("shard"),
        F.col("_first.seq").alias("seq"),
        F.col("_first.arrived_at").alias("arrived_at"),
        F.col("_first.payload").alias("payload"),
    )


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _field_text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _invoice_time(text: Column) -> Column:
    """Parse one of the three accepted time forms; NULL for any other text or an impossible
    calendar date."""
    iso = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    iso_ts = F.try_make_timestamp_ntz(
        part(iso, 1), part(iso, 2), part(iso, 3), part(iso, 4), part(iso, 5),
        part(iso, 6).cast("decimal(8,6)"),
    )
    dmy_ts = F.try_make_timestamp_ntz(
        part(dmy, 3), part(dmy, 2), part(dmy, 1), part(dmy, 4), part(dmy, 5),
        F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(iso), iso_ts).when(text.rlike(dmy), dmy_ts)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed line fields and ``reason`` (NULL for a good payload, else 'missing',
    'unparseable' or 'invalid_field') to feed messages."""
    payload = F.col("payload")
    trimmed = F.regexp_replace(payload, r"^\s+|\s+$", "")
    v = F.try_parse_json(payload)
    missing = payload.isNull() | (trimmed == "")
    whole_object = (
        v.isNotNull()
        & F.schema_of_variant(v).startswith("OBJECT")
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    qty_type, price_type = _field_type(v, "Quantity"), _field_type(v, "UnitPrice")
    qty_text = _field_text(v, "Quantity")
    quantity_ok = qty_type.isin(*_INTEGER_TYPES) | (
        (qty_type == "STRING") & qty_text.rlike(r"^[+-]?\d{1,18}$")
    )
    price_ok = (
        price_type.isNotNull()
        & (price_type.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | price_type.startswith("DECIMAL"))
    )
    date_type = _field_type(v, "InvoiceDate")
    invoice_time = F.when(date_type == "STRING", _invoice_time(_field_text(v, "InvoiceDate")))
    fields_ok = (
        (_field_type(v, "InvoiceNo") == "STRING")
        & (_field_type(v, "StockCode") == "STRING")
        & quantity_ok
        & price_ok
        & invoice_time.isNotNull()
    )
    reason = (
        F.when(missing, F.lit("missing"))
        .when(~F.coalesce(whole_object, F.lit(False)), F.lit("unparseable"))
        .when(~F.coalesce(fields_ok, F.lit(False)), F.lit("invalid_field"))
    )
    return messages.select(
        "*",
        reason.alias("reason"),
        _field_text(v, "InvoiceNo").alias("InvoiceNo"),
        _field_text(v, "StockCode").alias("StockCode"),
        _field_text(v, "Description").alias("Description"),
        F.try_variant_get(v, "$.Quantity", "bigint").alias("Quantity"),
        invoice_time.alias("InvoiceDate"),
        F.try_variant_get(v, "$.UnitPrice", "double").alias("UnitPrice"),
        F.try_variant_get(v, "$.CustomerID", "bigint").alias("CustomerID"),
        _field_text(v, "Country").alias("Country"),
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed purchase lines of the good messages."""
    return parsed.where(F.col("reason").isNull()).select(*FEED_LINE_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The messages that cannot become purchase lines, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def feed_lines(feed: DataFrame) -> DataFrame:
    """Typed purchase lines from a batch of feed messages, redeliveries collapsed."""
    return good_lines(parse_messages(first_deliveries(feed)))


def quarantine_feed_messages(feed: DataFrame) -> DataFrame:
    """Bad messages of a batch of feed messages, once per event."""
    return quarantined(parse_messages(first_deliveries(feed)))


def feed_redelivery_audit(feed: DataFrame) -> DataFrame:
    """Per shard: messages, redundant copies (a copy with a smaller (arrived_at, shard, seq)
    exists for its event) and distinct events."""
    # Events have a handful of copies, so ranking them per event is a small sort per key.
    order = Window.partitionBy("event_id").orderBy("arrived_at", "shard", "seq")
    tagged = feed.select("shard", "event_id", (F.row_number().over(order) > 1).alias("_redundant"))
    return tagged.groupBy("shard").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_redundant"), F.lit(1))).alias("redundant_copies"),
        F.count_distinct("event_id").alias("distinct_events"),
    )


def feed_late_arrivals(lines: DataFrame) -> DataFrame:
    """Per arrival date: messages, messages more than 24 hours late, and the largest delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("arrived_at"))
    return lines.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay_us > F.lit(24 * 3600 * 1_000_000), F.lit(1))).alias("late_messages"),
        F.max(delay_us / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )
