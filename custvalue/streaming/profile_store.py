"""A keyed store of customer profiles, merged one batch of purchase lines at a time.

Frequency counts distinct purchase times over a customer's whole history, so the store
keeps the distinct (customer, purchase time) pairs it has seen; a batch adds only the times
that are new.  The pairs lie in folders by purchase month, and a merge reads only the months its
own lines fall in.  They are spread over tasks by both columns, so a customer with a very
large history is not a hot key.  Revenue, line counts and first / last purchase are plain
sums and extremes, merged with one full outer join on the customer.

Every profile field merges by sum, min or max, and a batch's frequency counts only purchase
times the store has not seen, so the store is append-only: each merge writes just the
profile deltas of the customers it touches, costing in proportion to the batch rather than
to all customers.  Reading sums the deltas per customer; ``compact`` folds them into one
base version that later reads start from.

Each merge writes its new purchase times, the ids of the batches it applies and its profile
deltas under one version number, then appends one row to the version log; that row is the
commit point.  A batch id that is already committed is skipped, and a merge stopped before
its commit is simply redone, so replaying a batch never counts it twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from custvalue.defaults import AS_OF
from custvalue.functions.columns import line_revenue_rounded
from custvalue.operators.lines import valid_lines
from custvalue.operators.profile import finish_profile
from custvalue.plans.versioned import VersionedTable
from custvalue.plans.workspace import materialize

AGGREGATE_COLUMNS = (
    "customer_id", "frequency", "revenue_sum", "line_count", "dt_first_Invoice", "dt_last_Invoice",
)
# Batches with at most this many (customer, purchase time) keys broadcast them for the
# already-seen check.
BROADCAST_KEY_LIMIT = 2_000_000

TIMES_SCHEMA = "customer_id BIGINT, InvoiceDate TIMESTAMP_NTZ, purchase_month DATE, v INT"

STREAM_PROFILE_COLUMNS = (
    "customer_id", "frequency", "monetary_value", "avg_revenue", "dt_first_Invoice",
    "dt_last_Invoice",
)


class ProfileStore:
    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = 64):
        """``compact_every``: fold the deltas into a new base after this many merges since
        the last base (None never compacts automatically)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.profiles = VersionedTable(spark, f"{self.root}/profiles")
        self.times_path = f"{self.root}/purchase_times"
        self.batches_path = f"{self.root}/applied_batches"

    def _committed(self, path: str, schema: str, version: int | None = -1) -> DataFrame:
        """Rows of a companion table written by committed merges (up to ``version``)."""
        if version == -1:
            version = self.profiles.current_version()
        if version is not None:
            try:
                return self.spark.read.schema(schema).parquet(path).where(F.col("v") <= F.lit(version))
            except AnalysisException:  # no merge has written it yet
                pass
        return self.spark.createDataFrame([], schema)

    def applied_batches(self, version: int | None = -1) -> DataFrame:
        """Ids of the batches merged so far, with the version that merged them."""
        return self._committed(self.batches_path, "batch_id STRING, v INT", version)

    def seen_times(self, months: list[datetime.date], version: int | None = -1) -> DataFrame:
        """The ``customer_id`` and ``InvoiceDate`` pairs merged so far that fall in ``months``, given
        by their first days."""
        seen = self._committed(self.times_path, TIMES_SCHEMA, version)
        return seen.where(F.col("purchase_month").isin(months)).select("customer_id", "InvoiceDate")

    def _base_version(self) -> int:
        log = self.profiles.log()
        if log is None:
            return 0
        base = log.where(F.col("note") == F.lit("compact")).agg(F.max("version")).first()[0]
        return base or 0

    def aggregates(self) -> DataFrame:
        """The current profile aggregates: the deltas from the last compaction up to the
        last committed merge, summed per customer (one consistent set of versions)."""
        current = self.profiles.current_version()
        if current is None:
            schema = ("customer_id BIGINT, frequency BIGINT, revenue_sum DECIMAL(38,4), "
                      "line_count BIGINT, dt_first_Invoice TIMESTAMP_NTZ, "
                      "dt_last_Invoice TIMESTAMP_NTZ")
            return self.spark.createDataFrame([], schema)
        base = self._base_version()
        deltas = self.spark.read.parquet(self.profiles.root).where(
            (F.col("v") >= F.lit(base)) & (F.col("v") <= F.lit(current))
        )
        return deltas.groupBy("customer_id").agg(
            F.sum("frequency").alias("frequency"),
            F.sum("revenue_sum").alias("revenue_sum"),
            F.sum("line_count").alias("line_count"),
            F.min("dt_first_Invoice").alias("dt_first_Invoice"),
            F.max("dt_last_Invoice").alias("dt_last_Invoice"),
        ).select(*AGGREGATE_COLUMNS)

    def compact(self) -> int | None:
        """Fold all deltas into one base version; later reads start from it."""
        if self.profiles.current_version() is None:
            return None
        return self.profiles.commit(self.aggregates(), note="compact")

    def profiles_now(self, as_of=AS_OF) -> DataFrame:
        """Current profiles in the published form (NULL customer = anonymous lines)."""
        return finish_profile(self.aggregates(), as_of)

    def apply(self, lines: DataFrame, batch: Column | str) -> int | None:
        """Merge every batch of ``lines`` not merged yet; ``batch`` names each line's batch.

        Batches merge in any order with the same result, so several pending batches are
        merged in one pass.  Returns the committed version, or None when nothing was new.
        """
        current = self.profiles.current_version()
        applied = self.applied_batches(current).select(F.col("batch_id").alias("_batch"))
        if isinstance(batch, str):
            if not applied.where(F.col("_batch") == F.lit(batch)).isEmpty():
                return None
            pending_lines = lines
            batch_ids = self.spark.createDataFrame([(batch,)], "batch_id STRING")
        else:
            tagged = lines.withColumn("_batch", batch.cast("string"))
            # One row per merged batch; broadcast it only while that count is small.
            if applied.count() <= BROADCAST_KEY_LIMIT:
                applied = F.broadcast(applied)
            pending_lines = tagged.join(applied, "_batch", "left_anti")
            batch_ids = materialize(
                pending_lines.select(F.col("_batch").alias("batch_id")).distinct(), "batches")
            if batch_ids.isEmpty():
                return None
        per_time = materialize(
            valid_lines(pending_lines)
            .groupBy(F.col("CustomerID").alias("customer_id"), "InvoiceDate")
            .agg(F.sum(line_revenue_rounded()).alias("_revenue"), F.count(F.lit(1)).alias("_lines")),
            "purchase_times",
        )
        version = (current or 0) + 1
        month = F.to_date(F.trunc("InvoiceDate", "month")).alias("purchase_month")
        months = [r.purchase_month for r in per_time.select(month).distinct().collect()]
        new_times = per_time.select("customer_id", "InvoiceDate")
        if current is not None and months:
            keys = new_times.select(F.col("customer_id").alias("_c"), F.col("InvoiceDate").alias("_t"))
            if keys.count() <= BROADCAST_KEY_LIMIT:
                # The batch's keys are bounded and counted: broadcast them and scan the seen
                # times once, instead of shuffling the whole history every batch.
                keys = F.broadcast(keys)
            match = F.col("customer_id").eqNullSafe(F.col("_c")) & (F.col("InvoiceDate") == F.col("_t"))
            already = self.seen_times(months, current).join(keys, match, "left_semi").select(
                F.col("customer_id").alias("_c"), F.col("InvoiceDate").alias("_t"))
            new_times = new_times.join(already, match, "left_anti")
        # A folder per version, overwritten as a whole, so that nothing of a merge that stopped before
        # its commit remains.  Rebalancing gives each month few files, and a busy one several tasks.
        times_now = f"{self.times_path}/v={version}"
        new_times.withColumn("purchase_month", month).hint("rebalance", F.col("purchase_month")).write.mode(
            "overwrite"
        ).partitionBy("purchase_month").parquet(times_now)
        # Continue from the written folder: the anti-join above runs only once.
        new_times = self.spark.read.schema(TIMES_SCHEMA).parquet(times_now)
        batch_ids.write.mode("overwrite").parquet(f"{self.batches_path}/v={version}")
        delta = per_time.groupBy("customer_id").agg(
            F.sum("_revenue").alias("revenue_sum"),
            F.sum("_lines").alias("line_count"),
            F.min("InvoiceDate").alias("dt_first_Invoice"),
            F.max("InvoiceDate").alias("dt_last_Invoice"),
        ).join(
            new_times.groupBy(F.col("customer_id").alias("_nc")).agg(
                F.count(F.lit(1)).alias("frequency")
            ),
            F.col("customer_id").eqNullSafe(F.col("_nc")),
            "left",
        ).select(
            "customer_id", F.coalesce(F.col("frequency"), F.lit(0)).alias("frequency"),
            "revenue_sum", "line_count", "dt_first_Invoice", "dt_last_Invoice",
        )
        self.profiles.commit(delta, note="merge", version=version)
        if self.compact_every and self._merges_since_base() >= self.compact_every:
            return self.compact()
        return version

    def _merges_since_base(self) -> int:
        log = self.profiles.log()
        if log is None:
            return 0
        base = self._base_version()
        return log.where((F.col("note") == F.lit("merge")) & (F.col("version") > F.lit(base))).count()
