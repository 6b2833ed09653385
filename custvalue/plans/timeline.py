"""The segments that customers held over time, as periods that each run extends."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.plans.versioned import VersionedTable

TIMELINE_COLUMNS = ("customer_id", "segment", "valid_from", "valid_to")


def extend_timeline(timeline: VersionedTable, scored: DataFrame, date: datetime.date) -> DataFrame:
    """Record the segments of ``scored`` as those held from ``date`` on; returns the timeline.

    A period (``valid_from`` included, ``valid_to`` not) ends when its customer changes segment or is no
    longer scored; the current one has no ``valid_to``.  Running the latest date again first undoes what
    its earlier run did.  Earlier dates than that are refused, since later periods build on them.
    """
    day = F.lit(date)
    now = scored.select(
        F.col("customer_id").alias("_id"), F.col("kc_monetary_value").cast("int").alias("_segment")
    )
    kept = timeline.current()
    if kept is None:
        kept = scored.sparkSession.createDataFrame(
            [], "customer_id BIGINT, segment INT, valid_from DATE, valid_to DATE"
        )
    elif not kept.where((F.col("valid_from") > day) | (F.col("valid_to") > day)).isEmpty():
        raise ValueError(f"the timeline already goes beyond {date}")
    before = kept.where(F.col("valid_from") < day).withColumn(
        "valid_to", F.when(F.col("valid_to") < day, F.col("valid_to"))
    )
    current = before.where("valid_to is null").join(now, F.col("customer_id") == F.col("_id"), "full_outer")
    stays = F.col("_id").isNotNull() & F.col("segment").eqNullSafe(F.col("_segment"))
    stays &= F.col("customer_id").isNotNull()
    period = lambda *values: F.struct(*[v.alias(c) for v, c in zip(values, TIMELINE_COLUMNS)])
    old = period(F.col("customer_id"), F.col("segment"), F.col("valid_from"), F.when(~stays, day))
    new = period(F.col("_id"), F.col("_segment"), day, F.lit(None).cast("date"))
    periods = F.filter(
        F.array(old, F.when(~stays, new)), lambda p: p["customer_id"].isNotNull()
    )
    timeline.commit(
        before.where("valid_to is not null").unionByName(current.select(F.inline(periods))), note=date.isoformat()
    )
    return timeline.current()
