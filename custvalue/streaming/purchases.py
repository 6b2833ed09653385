"""Streaming jobs over landed purchase-line files.

Sources are read with a declared schema; progress lives in a checkpoint folder, so a stopped
query resumes where it left off.  Profiles go to a ``ProfileStore`` through ``foreachBatch``
with the micro-batch id as batch id, so a replayed micro-batch is recognised and skipped.
Small running results (counts per validity reason, freshness) are Spark's own stateful
aggregations, written in full after each micro-batch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.defaults import AS_OF, DISCOUNT, HORIZON_DAYS
from custvalue.functions.columns import is_valid_line, validity_reason
from custvalue.operators.segments import SegmentModel, assign_segments
from custvalue.operators.value import value_profiles
from custvalue.plans.versioned import VersionedTable
from custvalue.sources.purchases import PURCHASE_LINE_SCHEMA
from custvalue.streaming.profile_store import STREAM_PROFILE_COLUMNS, ProfileStore


def read_line_stream(
    spark: SparkSession,
    source: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Purchase-line files as a stream (oldest files first), under the declared schema."""
    reader = spark.readStream.schema(PURCHASE_LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    """Run ``stream`` into ``sink`` (a foreachBatch function) until the data available now
    is processed, keeping progress in ``checkpoint``; raise if the query failed."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_customer_profiles(stream: DataFrame, store: ProfileStore, checkpoint: str) -> ProfileStore:
    """Keep ``store`` current with the lines arriving on ``stream`` (late lines included:
    nothing is dropped by lateness, because a lifetime profile has no closing window)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"micro-batch-{batch_id}")

    run_to_end(stream, merge, checkpoint)
    return store


def stream_profiles_table(store: ProfileStore, as_of=AS_OF) -> DataFrame:
    return store.profiles_now(as_of).select(*STREAM_PROFILE_COLUMNS)


def _complete_to_table(table: VersionedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, note=f"micro-batch-{batch_id}")

    return write


def stream_valid_line_counts(stream: DataFrame, table: VersionedTable, checkpoint: str) -> DataFrame:
    """Running line counts per first failed validity test ('valid' when none fails)."""
    counts = stream.groupBy(validity_reason().alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
    run_to_end(counts, _complete_to_table(table), checkpoint, mode="complete")
    return table.current().select("reason", "lines")


def stream_data_freshness(stream: DataFrame, table: VersionedTable, checkpoint: str) -> DataFrame:
    """Running latest purchase date (any line), recency anchor (valid lines, anonymous
    included) and lines seen.  Maxima never move back when old lines land late."""
    fresh = stream.agg(
        F.max(F.to_date("InvoiceDate")).alias("latest_purchase_date"),
        F.max(F.when(is_valid_line(), F.col("InvoiceDate"))).alias("dt_current_date"),
        F.count(F.lit(1)).alias("lines_seen"),
    )
    run_to_end(fresh, _complete_to_table(table), checkpoint, mode="complete")
    return table.current().select("latest_purchase_date", "dt_current_date", "lines_seen")


def score_snapshot(
    store: ProfileStore,
    model: SegmentModel,
    as_of=AS_OF,
    discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Value and segment customers from one consistent version of the profile store.

    The store keeps the anonymous group too, so the anchor (latest valid purchase) moves
    exactly as in the batch job when an anonymous purchase lands late.
    """
    profile = store.profiles_now(as_of)
    return assign_segments(value_profiles(profile, discount, horizon), model)


def daily_batches(lines: DataFrame) -> DataFrame:
    """Landed lines tagged with their landing day, the unit of the daily upsert."""
    return lines.withColumn("_day", F.to_date("ingested_at"))


def upsert_daily_batches(store: ProfileStore, lines: DataFrame, days_per_merge: int = 92) -> int | None:
    """Merge every landing day of ``lines`` that the store has not merged yet, in date order.

    A daily run finds one new day.  A store that is behind catches up by ``days_per_merge`` days at a
    time; any number gives the same profiles.  Returns the last committed version, or None when no
    day was new.
    """
    merged = {r.batch_id for r in store.applied_batches().collect()}
    landed = [r[0] for r in lines.select(F.to_date("ingested_at")).distinct().collect() if r[0]]
    pending = sorted(day for day in landed if day.isoformat() not in merged)
    version = None
    for start in range(0, len(pending), days_per_merge):
        days = pending[start : start + days_per_merge]
        # Bounds on the stored column let the scan skip lines landed at other times.
        since, until = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in
                        (days[0], days[-1] + datetime.timedelta(days=1)))
        part = lines.where((F.col("ingested_at") >= since) & (F.col("ingested_at") < until))
        version = store.apply(daily_batches(part), F.col("_day"))
    return version
