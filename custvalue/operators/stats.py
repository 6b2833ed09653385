"""Table profiles and approximate counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custvalue.operators.lines import valid_lines
from custvalue.operators.ranking import quantiles, ranked_values

SUMMARY_COLUMNS = ("Quantity", "UnitPrice")
_STATS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("statistic", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
    ]
)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows (every row, repeats and NULLs included) and of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def approx_table_summary(
    df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """Count, mean, sample stddev, min, approximate quartiles and max per numeric column.

    One aggregate pass; quartiles come from ``percentile_approx`` (values present in the
    column, rank error about 1 / accuracy).  The single result row is unpivoted in Spark.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).cast("double").alias(f"{c}|count"),
            F.avg(c).alias(f"{c}|mean"),
            F.stddev_samp(c).alias(f"{c}|stddev"),
            F.min(c).cast("double").alias(f"{c}|min"),
            F.max(c).cast("double").alias(f"{c}|max"),
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}|q"),
        ]
    row = df.agg(*aggs)
    entries = []
    for c in columns:
        for stat in _STATS:
            if stat.endswith("%"):
                idx = {"25%": 1, "50%": 2, "75%": 3}[stat]
                val = F.element_at(F.col(f"`{c}|q`"), idx)
            else:
                val = F.col(f"`{c}|{stat}`")
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(stat).alias("statistic"),
                                    val.cast("double").alias("value")))
    return row.select(F.inline(F.array(*entries)))


def table_summary(df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Exact count, mean, sample stddev, min, quartiles and max per numeric column.

    Quartiles interpolate linearly between the values at positions ``p * (count - 1)``.  Everything is
    taken from the counted distinct values, so the table is scanned once and no buffer holds a whole
    column; only the final numbers are assembled on the driver.
    """
    ranked = ranked_values(df, {c: c for c in columns})
    quartiles = {r["m"]: r["q"] for r in quantiles(ranked, (0.25, 0.5, 0.75)).collect()}
    number = F.sum("cnt")
    moments = {r["m"]: r for r in ranked.groupBy("m").agg(
        number.cast("double").alias("count"), (F.sum(F.col("v") * F.col("cnt")) / number).alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    ).collect()}
    means = F.create_map(*[F.lit(x) for m, r in moments.items() for x in (m, r["mean"])]) if moments else None
    spreads = {} if means is None else dict(ranked.groupBy("m").agg(F.sqrt(F.try_divide(
        F.sum(F.pow(F.col("v") - F.element_at(means, F.col("m")), 2) * F.col("cnt")), number - 1
    ))).collect())
    rows = []
    for c in columns:
        stats = {"count": 0.0, **(moments[c].asDict() if c in moments else {}), "stddev": spreads.get(c)}
        stats |= zip(("25%", "50%", "75%"), quartiles.get(c, ()))
        rows += [(c, s, stats.get(s)) for s in _STATS]
    return df.sparkSession.createDataFrame(rows, _SUMMARY_SCHEMA)


def approx_purchase_frequency(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct purchase times per customer.

    The sketches grow with what they hold, so the many customers with few purchases add only some
    bytes each to the shuffle.
    """
    size = math.ceil(2 * math.log2(1.04 / relative_sd))
    sketch = F.hll_sketch_agg(F.col("InvoiceDate").cast("string"), size)
    return valid_lines(lines).groupBy(F.col("CustomerID").alias("customer_id")).agg(
        F.hll_sketch_estimate(sketch).alias("approx_frequency")
    )


def approx_customers_per_segment(scored: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per segment (HyperLogLog++)."""
    return scored.groupBy(F.col("kc_monetary_value").cast("int").alias("cluster_number")).agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers")
    )
