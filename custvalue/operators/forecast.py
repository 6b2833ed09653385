"""What customers will do next, learned from what they did after an earlier date.

To look ``days`` beyond a cut, the history before the cut is itself cut ``days`` earlier: how customers
stood then, and what they did up to the cut, is what the forecasts learn from.  Nothing dated at or after
the cut is read.  All that is learned comes from exact counts and sums, or from a model fitted to counts in
a fixed order, so the same input gives the same forecast however Spark divides the work.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import REVENUE_TYPE, cents, line_revenue_rounded
from custvalue.operators.lines import valid_lines
from custvalue.plans.workspace import materialize

#: Habits that decide whether a customer returns, on a logarithmic scale.
HABITS = ("frequency", "recency", "age")
#: Width of the classes that customers are counted in before a model is fitted to the counts.
CLASS_WIDTH = 0.2


def purchases_before(lines: DataFrame, cut: datetime.datetime) -> DataFrame:
    """``customer_id``, ``InvoiceDate`` and ``revenue`` of every purchase time before ``cut``, written
    once as forecasts read it twice.  Anonymous purchases are left out."""
    bought = valid_lines(lines).where((F.col("InvoiceDate") < F.lit(cut)) & F.col("CustomerID").isNotNull())
    return materialize(
        bought.groupBy(F.col("CustomerID").alias("customer_id"), "InvoiceDate").agg(
            F.sum(line_revenue_rounded()).alias("revenue")
        ), "purchases",
    )


def customers_at(purchases: DataFrame, date: datetime.datetime) -> DataFrame:
    """How customers stood at ``date``, and what they have done since.

    ``frequency`` and ``spend`` count purchases before it, ``recency`` and ``age`` the days from the last
    and the first of them, and ``later_purchases`` and ``later_spend`` those from ``date`` on.  Customers
    without an earlier purchase are left out.
    """
    before = F.col("InvoiceDate") < F.lit(date)
    earlier = lambda c: F.when(before, F.col(c))
    days = lambda c: F.datediff(F.lit(date), F.to_date(c))
    nothing = F.lit(0).cast(REVENUE_TYPE)
    return purchases.groupBy("customer_id").agg(
        F.count_if(before).alias("frequency"),
        F.sum(earlier("revenue")).alias("spend"),
        days(F.max(earlier("InvoiceDate"))).alias("recency"),
        days(F.min(earlier("InvoiceDate"))).alias("age"),
        F.count_if(~before).alias("later_purchases"),
        F.coalesce(F.sum(F.when(~before, F.col("revenue"))), nothing).alias("later_spend"),
    ).where("frequency > 0")


def _valued(customers: DataFrame) -> DataFrame:
    return customers.where(F.round("spend", 2) > 0)


def predict_returning(lines: DataFrame, cut: datetime.datetime, days: int = 60) -> DataFrame:
    """``return_probability``: the chance that a customer with positive spend before ``cut`` buys again
    within ``days`` of it.

    A logistic model of frequency, recency and time since the first purchase, fitted to the customers of
    ``days`` before the cut.  They are counted by classes of these habits first, so the model sees a
    bounded table, whatever their number.  Without such customers every chance is one half.
    """
    purchases = purchases_before(lines, cut)
    scale = lambda c: F.log1p(F.col(c).cast("double"))
    earlier = customers_at(purchases, cut - datetime.timedelta(days=days)).groupBy(
        (F.col("later_purchases") > 0).cast("int").alias("returned"),
        *[F.round(scale(c) / CLASS_WIDTH).alias(c) for c in HABITS],
    ).agg(F.count(F.lit(1)).cast("double").alias("customers"))
    # One short partition in a fixed order: sums of doubles depend on their order.
    counts = materialize(earlier.coalesce(1).sortWithinPartitions("returned", *HABITS), "habits")
    now = _valued(customers_at(purchases, cut))
    if counts.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("return_probability"))
    vector = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    model = LogisticRegression(
        featuresCol="habits", labelCol="returned", weightCol="customers", probabilityCol="chances",
        regParam=1e-3,
    ).fit(vector.transform(counts))
    scaled = now.select("customer_id", *[(scale(c) / CLASS_WIDTH).alias(c) for c in HABITS])
    chance = vector_to_array("chances")[1]
    return model.transform(vector.transform(scaled)).select(
        "customer_id", chance.alias("return_probability")
    )


def _pace(days: int) -> Column:
    """Spend within ``days`` if a customer keeps their pace.  Adding ``days`` to their age keeps a first
    purchase of yesterday from counting as a daily habit."""
    return F.col("spend").cast("double") * days / (F.col("age") + days)


def forecast_spend(lines: DataFrame, cut: datetime.datetime, days: int = 90) -> DataFrame:
    """``expected_spend`` of each customer with positive spend before ``cut`` in the ``days`` after it,
    rounded to cents.

    Each customer's pace so far, times what customers of about the same number of purchases (1, 2 to 3, 4 to
    7 and so on) spent in the ``days`` before the cut for each unit of the pace they had then.  Classes
    that had no customers then take the ratio of all; without any customers a pace counts in full.
    """
    purchases = purchases_before(lines, cut)
    habit = F.floor(F.log2("frequency")).cast("int").alias("habit")
    # Whole cents: exact sums don't depend on their order.
    pace = F.round(_pace(days), 2).cast("decimal(28,2)")
    ratio = F.try_divide(F.sum("later_spend").cast("double"), F.sum(pace).cast("double"))
    earlier = customers_at(purchases, cut - datetime.timedelta(days=days))
    kept = earlier.groupBy(habit).agg(ratio.alias("_kept"))
    overall = F.coalesce(earlier.agg(ratio).scalar(), F.lit(1.0))
    now = _valued(customers_at(purchases, cut)).withColumn("habit", habit)
    return now.join(F.broadcast(kept), "habit", "left").select(  # at most 64 classes
        "customer_id", cents(_pace(days) * F.coalesce("_kept", overall)).alias("expected_spend")
    )
