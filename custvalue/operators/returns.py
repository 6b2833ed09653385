"""Customer value after returned goods.

A return takes back units that the customer bought earlier, never more than they still have.  That
running balance needs no loop: where ``s`` is the running sum of units (returns negative) and ``m`` the
lesser of 0 and its running minimum, ``-m`` counts the units that were returned without having been
bought, so each return takes back its units less what it adds to ``-m``.

Only products that a customer has returned matter, and units bought or returned at one time and price
are added up first.  A customer and product with very many lines therefore costs one row per distinct
time, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.defaults import DISCOUNT, HORIZON_DAYS
from custvalue.functions.clv import clv
from custvalue.functions.columns import cents, cents_decimal, is_valid_line, line_revenue_exact


def returned_units(lines: DataFrame) -> DataFrame:
    """``customer_id``, ``StockCode``, ``InvoiceDate``, ``UnitPrice`` and ``units`` taken back by the
    returns of ``lines``, added up per time and price.

    A return is a dated line of a known customer with negative quantity and positive price.  At equal
    times purchases count before returns, and dearer returns before cheaper ones.  Units beyond those
    bought and not yet taken back are ignored.
    """
    known = F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & (F.col("UnitPrice") > 0)
    keys = [F.col("CustomerID").alias("customer_id"), "StockCode"]
    returned = lines.where(known & (F.col("Quantity") < 0)).select(*keys).distinct()
    moves = lines.where(known & (F.col("Quantity") != 0)).select(
        *keys, "InvoiceDate", "Quantity",
        F.when(~is_valid_line(), F.col("UnitPrice")).alias("return_price"),
    )
    same = moves["customer_id"] == returned["customer_id"]
    same &= moves["StockCode"].eqNullSafe(returned["StockCode"])
    added = moves.join(returned, same, "left_semi").groupBy(
        "customer_id", "StockCode", "InvoiceDate", "return_price"
    ).agg(F.sum("Quantity").alias("moved"))
    history = Window.partitionBy("customer_id", "StockCode").orderBy(
        "InvoiceDate", F.desc_nulls_first("return_price")
    )
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    never_bought = -F.least(F.lit(0), F.min("balance").over(so_far))
    counted = added.withColumn("balance", F.sum("moved").over(so_far)).withColumn(
        "never_bought", never_bought
    )
    ignored = F.col("never_bought") - F.lag("never_bought", 1, 0).over(history)
    return counted.withColumn("units", -F.col("moved") - ignored).where("return_price is not null").select(
        "customer_id", "StockCode", "InvoiceDate", F.col("return_price").alias("UnitPrice"), "units"
    )


def value_after_returns(
    valued: DataFrame, lines: DataFrame, discount: float = DISCOUNT, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Spend and lifetime value of every valued customer without what they sent back.

    ``net_value`` is the spend less ``returned_value`` (negative if a return was dearer than the
    purchase) and ``net_clv`` the lifetime value of that spend; frequency and recency stay.
    """
    taken = returned_units(lines).groupBy(F.col("customer_id").alias("_id")).agg(
        F.sum("units").alias("_units"),
        F.round(F.sum(line_revenue_exact("units", "UnitPrice")), 2).alias("_value"),
    )
    joined = valued.join(taken, F.col("customer_id") == F.col("_id"), "left")
    returned = F.coalesce("_value", F.lit(0))
    net = cents(cents_decimal("monetary_value") - returned)
    return joined.select(
        "customer_id",
        "monetary_value",
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("returned_units"),
        returned.cast("double").alias("returned_value"),
        net.alias("net_value"),
        "CLV_SQL",
        clv(net, "frequency", "recency_dt", discount, horizon).alias("net_clv"),
    )
