"""Customer value analytics on Spark.

Turns raw purchase lines into recency / frequency / monetary profiles, estimates each
customer's lifetime value (CLV), labels customers with segments from ordered rule models,
and publishes scored customers plus a segment report.  Every step is a DataFrame -> DataFrame
function, so the whole flow is one lazily planned Spark job that Catalyst optimizes.

Subpackages:

* ``custvalue.functions``  Column builders (validity, revenue, rounding, CLV formulas, calendar
  features, interval membership).
* ``custvalue.sources``    Readers with declared schemas, schema checks and purchase-feed parsing.
* ``custvalue.operators``  DataFrame operators: profiles, valuation, segments, reports, tiers,
  audits, statistics and learned models.
* ``custvalue.plans``      Whole jobs: the batch valuation job, sinks and catalog publishing,
  reruns, merges and snapshot series.
* ``custvalue.streaming``  Structured Streaming jobs that keep profiles and counts current.
"""

from custvalue.defaults import AS_OF, DISCOUNT, HORIZON_DAYS

__all__ = ["AS_OF", "DISCOUNT", "HORIZON_DAYS"]
