"""The cleaned purchase table: copies removed, text tidied, revenue added, invalid lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import is_valid_line, line_revenue_rounded, validity_reason
from custvalue.operators.lines import with_copies_together
from custvalue.plans.sinks import write_parquet


def tidy(text: str) -> Column:
    """The text in upper case without blanks, tabs and line breaks around it; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(""))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with tidy ``Description`` and ``Country``; of those equal but for ``ingested_at``, the one
    that landed first."""
    tidied = lines.withColumns({c: tidy(c) for c in ("Description", "Country")})
    keys = [c for c in lines.columns if c != "ingested_at"]
    first = with_copies_together(tidied, keys).groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at"))
    return first.select(*lines.columns)


def curate_purchase_lines(lines: DataFrame, curated_dir: str, invalid_dir: str) -> DataFrame:
    """Write the valid distinct lines to ``curated_dir``, a folder per purchase month, and the others with
    their ``reason`` to ``invalid_dir``; both replace what was there.  Returns the written valid lines.

    Copies are valid or invalid alike, so each table shuffles only its own lines.
    """
    valid = F.coalesce(is_valid_line(), F.lit(False))
    month = F.to_date(F.trunc("InvoiceDate", "month"))
    good = distinct_lines(lines.where(valid)).withColumns(
        {"revenue": line_revenue_rounded().cast("double"), "purchase_month": month}
    )
    bad = distinct_lines(lines.where(~valid)).withColumn("reason", validity_reason())
    write_parquet(good, curated_dir, ["purchase_month"])
    write_parquet(bad, invalid_dir)
    return lines.sparkSession.read.schema(good.schema).parquet(curated_dir).select(*good.columns)
