"""Valuation of several cuts of the purchase history in one pass.

Profiles are additive over disjoint time buckets: a purchase time falls in exactly one
bucket, so distinct purchase times, revenue and line counts add up, and first / last
purchase combine by min / max.  Lines are therefore aggregated once per (bucket, customer);
each bucket row is then copied to every snapshot that includes it, and merged per
(snapshot, customer).  Thirteen month-end snapshots cost one scan of the lines, not
thirteen.  Each snapshot gets its own anchor (latest valid purchase before its cut,
anonymous purchases included), joined from a table with one row per snapshot.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.defaults import AS_OF, DISCOUNT, HORIZON_DAYS
from custvalue.functions.clv import clv
from custvalue.functions.columns import line_revenue_rounded
from custvalue.operators.lines import valid_lines
from custvalue.operators.profile import PROFILE_COLUMNS, finish_profile, recency_days
from custvalue.operators.report import share_pct
from custvalue.operators.segments import SegmentModel, assign_segments
from custvalue.operators.value import is_valued
from custvalue.plans.workspace import materialize


def _aggregate(lines: DataFrame, key: Column) -> DataFrame:
    return valid_lines(lines).groupBy(key.alias("_key"), F.col("CustomerID").alias("customer_id")).agg(
        F.count_distinct("InvoiceDate").alias("frequency"),
        F.sum(line_revenue_rounded()).alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("InvoiceDate").alias("dt_first_Invoice"),
        F.max("InvoiceDate").alias("dt_last_Invoice"),
    )


def _merge(aggregates: DataFrame, key: str) -> DataFrame:
    return aggregates.groupBy(key, "customer_id").agg(
        F.sum("frequency").alias("frequency"),
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("line_count").alias("line_count"),
        F.min("dt_first_Invoice").alias("dt_first_Invoice"),
        F.max("dt_last_Invoice").alias("dt_last_Invoice"),
    )


def _value_keyed(aggregates: DataFrame, key: str, groups: int, as_of, discount, horizon) -> DataFrame:
    # The keyed profiles feed both the anchors and the valuation: write them once.
    profile = materialize(finish_profile(aggregates, as_of, keys=(key,)))
    # One anchor per group; ``groups`` bounds this table, so broadcasting it is safe.
    anchors = profile.groupBy(key).agg(F.max("dt_last_Invoice").alias("_anchor"))
    if groups <= 10_000:
        anchors = F.broadcast(anchors)
    with_r = profile.join(anchors, key).withColumn(
        "recency_dt", recency_days("dt_last_Invoice", F.col("_anchor")).cast("float")
    )
    value = clv("monetary_value", "frequency", "recency_dt", discount, horizon)
    return with_r.where(is_valued()).select(
        key, *PROFILE_COLUMNS, "recency_dt", value.alias("CLV_SQL"),
        value.cast("float").alias("CLV_UDF"),
    )


def value_by_period(
    lines: DataFrame,
    period: Column,
    periods: int,
    as_of=AS_OF,
    discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Valued customers per disjoint period of lines (each period valued on its own, with
    its own anchor).  ``periods`` bounds the number of distinct period values."""
    agg = _aggregate(lines, period).withColumnRenamed("_key", "period")
    return _value_keyed(agg, "period", periods, as_of, discount, horizon)


def value_at_cuts(
    lines: DataFrame,
    cuts: Sequence[datetime.datetime | None],
    as_of=AS_OF,
    discount: float = DISCOUNT,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Valued customers of each snapshot ``k`` (column ``snapshot``, 0-based), made from
    the lines with ``InvoiceDate`` before ``cuts[k]``; ``None`` means the whole history.
    ``cuts`` must be ascending with ``None`` last."""
    finite = [c for c in cuts if c is not None]
    if finite != sorted(finite) or any(c is None for c in cuts[: len(finite)]):
        raise ValueError("cuts must be ascending, with None only at the end")
    bucket = F.lit(0)
    for c in finite:
        bucket = bucket + F.when(F.col("InvoiceDate") >= F.lit(c), 1).otherwise(0)
    per_bucket = _aggregate(lines, bucket)
    last = len(cuts) - 1
    # Bucket b holds times in [cut_{b-1}, cut_b): it belongs to snapshots b .. last.
    exploded = per_bucket.where(F.col("_key") <= F.lit(last)).select(
        F.explode(F.sequence(F.col("_key"), F.lit(last))).alias("snapshot"),
        *[c for c in per_bucket.columns if c != "_key"],
    )
    return _value_keyed(_merge(exploded, "snapshot"), "snapshot", len(cuts), as_of, discount,
                        horizon)


def segment_migration(
    lines: DataFrame, model: SegmentModel, cut: datetime.datetime
) -> DataFrame:
    """Segments from the history before ``cut`` against the full history, per customer."""
    scored = assign_segments(value_at_cuts(lines, [cut, None]), model)
    moved = scored.groupBy("customer_id").agg(
        F.max(F.when(F.col("snapshot") == 0, F.col("kc_monetary_value"))).alias("segment_before"),
        F.max(F.when(F.col("snapshot") == 1, F.col("kc_monetary_value"))).alias("segment_after"),
    )
    return moved.select(
        "customer_id",
        F.col("segment_before").cast("int").alias("segment_before"),
        F.col("segment_after").cast("int").alias("segment_after"),
        (~F.col("segment_before").eqNullSafe(F.col("segment_after"))).alias("changed"),
    )


def month_starts(first: datetime.date, last: datetime.date) -> list[datetime.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(datetime.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def segment_share_by_month_end(
    lines: DataFrame,
    model: SegmentModel,
    first_month: datetime.date,
    last_month: datetime.date,
) -> DataFrame:
    """Segment shares of a valuation rerun at each month end from ``first_month`` to
    ``last_month``; a snapshot holds the lines before the first instant of the next month."""
    months = month_starts(first_month, last_month)
    cuts = [
        datetime.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1) for m in months
    ]
    scored = assign_segments(value_at_cuts(lines, cuts), model)
    counts = scored.groupBy("snapshot", F.col("kc_monetary_value").alias("cluster_number")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    month_of = F.element_at(F.array(*[F.lit(m) for m in months]), F.col("snapshot") + 1)
    total = F.sum("customers").over(Window.partitionBy("snapshot"))
    return counts.select(
        month_of.alias("snapshot_month"),
        F.col("cluster_number").cast("int").alias("cluster_number"),
        F.col("customers").cast("bigint").alias("customers"),
        share_pct(F.col("customers"), total).alias("percent_of_customers"),
    )


def segment_transition_matrix(
    lines: DataFrame, model: SegmentModel, cut: datetime.datetime
) -> DataFrame:
    """Customers per (segment before ``cut``, segment on the full history), with their share
    of the source segment; customers new after the cut have a NULL source segment."""
    moved = segment_migration(lines, model, cut)
    counts = moved.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers")
    )
    source_total = F.sum("customers").over(Window.partitionBy("segment_before"))
    return counts.select(
        "segment_before",
        "segment_after",
        "customers",
        share_pct(F.col("customers"), source_total).alias("share_of_source"),
    )


def segment_stability(
    lines: DataFrame,
    model: SegmentModel,
    first_month: datetime.date,
    last_month: datetime.date,
) -> DataFrame:
    """Per month-end snapshot after the first and per segment of the previous snapshot:
    customers valued in both snapshots, how many kept their segment, and that share.

    Snapshots come from the one-pass valuation; consecutive snapshots are paired with one
    join keyed by (snapshot, customer), whose keys are unique.
    """
    months = month_starts(first_month, last_month)
    cuts = [datetime.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1) for m in months]
    scored = materialize(
        assign_segments(value_at_cuts(lines, cuts), model).select(
            "snapshot", "customer_id", "kc_monetary_value"),
        "segment_snapshots",
    )
    before = scored.select((F.col("snapshot") + 1).alias("snapshot"), "customer_id",
                           F.col("kc_monetary_value").alias("_before"))
    after = scored.select("snapshot", "customer_id", F.col("kc_monetary_value").alias("_after"))
    pairs = before.join(after, ["snapshot", "customer_id"])
    counts = pairs.groupBy("snapshot", "_before").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_before") == F.col("_after"), F.lit(1))).alias("kept"),
    )
    month_of = F.element_at(F.array(*[F.lit(m) for m in months]), F.col("snapshot") + 1)
    return counts.select(
        month_of.alias("snapshot_month"),
        F.col("_before").cast("int").alias("cluster_number"),
        "customers",
        "kept",
        share_pct(F.col("kept"), F.col("customers")).alias("kept_pct"),
    )
