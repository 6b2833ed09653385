"""Streaming ingestion of the web-shop purchase feed.

Each micro-batch is reduced to the first copy of every event in it and parsed (``sources.feed``).
Good lines are appended to one table and bad messages to another, both under the micro-batch's own
version; the version log row commits them together.  A replayed micro-batch finds its id in the log
and is skipped, so nothing is lost or written twice after a restart.

Copies of an event can arrive in different micro-batches and in any order.  Ingestion never
looks back; readers take each event's copy with the smallest (arrived_at, shard, seq) over all
micro-batches, so lines, quarantine and profiles don't depend on how messages were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.defaults import AS_OF
from custvalue.operators.profile import customer_profile
from custvalue.plans.versioned import VersionedTable
from custvalue.plans.workspace import materialize
from custvalue.sources.feed import (
    FEED_LINE_COLUMNS,
    FEED_SCHEMA,
    QUARANTINE_COLUMNS,
    first_deliveries,
    good_lines,
    parse_messages,
    quarantined,
)
from custvalue.streaming.profile_store import STREAM_PROFILE_COLUMNS
from custvalue.streaming.purchases import run_to_end


def read_feed_stream(
    spark: SparkSession, source: str, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class FeedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionedTable(spark, f"{self.root}/batches")
        self.lines_path = f"{self.root}/purchase_lines"
        self.quarantine_path = f"{self.root}/quarantine"

    def _ingested(self, batch_id: str) -> bool:
        log = self.log.log()
        return log is not None and not log.where(F.col("note") == F.lit(batch_id)).isEmpty()

    def events(self) -> DataFrame:
        """The first copy of every event ingested so far, parsed; ``reason`` is NULL for good ones."""
        version = self.log.current_version()
        if version is None:
            return parse_messages(self.spark.createDataFrame([], FEED_SCHEMA))
        tables = (self.spark.read.parquet(p) for p in (self.lines_path, self.quarantine_path))
        good, bad = (t.where(F.col("v") <= F.lit(version)).drop("v") for t in tables)
        copies = good.unionByName(bad, allowMissingColumns=True)
        first = F.min_by(F.struct(*copies.columns), F.struct("arrived_at", "shard", "seq"))
        return copies.groupBy(F.col("event_id").alias("_id")).agg(first.alias("_first")).select("_first.*")

    def lines(self) -> DataFrame:
        return good_lines(self.events())

    def quarantine(self) -> DataFrame:
        return quarantined(self.events())

    def ingest(self, messages: DataFrame, batch_id: str) -> None:
        """Ingest one batch of messages, unless it has been ingested before."""
        if self._ingested(batch_id):
            return
        version = self.log.next_version()
        parsed = materialize(parse_messages(first_deliveries(messages)), "parsed-messages")
        for columns, good, path in ((FEED_LINE_COLUMNS, F.col("reason").isNull(), self.lines_path),
                                    (QUARANTINE_COLUMNS, F.col("reason").isNotNull(), self.quarantine_path)):
            # A copy's place in the stream tells later which copy of an event came first.
            rows = parsed.where(good).select(*columns, "shard", "seq")
            rows.write.mode("overwrite").parquet(f"{path}/v={version}")
        self.log.commit(self.spark.createDataFrame([(batch_id,)], "batch_id STRING"),
                        note=batch_id, version=version)


def feed_profiles(feed: FeedStore, as_of=AS_OF) -> DataFrame:
    """Customer profiles over the lines ingested so far."""
    return customer_profile(feed.lines(), as_of).select(*STREAM_PROFILE_COLUMNS)


def ingest_feed(stream: DataFrame, feed: FeedStore, checkpoint: str) -> FeedStore:
    """Run the feed stream to the end of the available messages."""
    run_to_end(stream, lambda batch, batch_id: feed.ingest(batch, f"micro-batch-{batch_id}"), checkpoint)
    return feed
