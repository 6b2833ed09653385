"""Recency / frequency / monetary tiers (quintiles by default) and their cross-tab with
rule segments.

A customer's tier on a measure is ``1 + floor(tiers * (customers strictly worse) / n)``:
equal values share a tier and recent, frequent, high-spending customers score high.  The
exact version derives cut points from exact ranks (see ``ranking``); the approximate one from
``percentile_approx`` in a single aggregate, for very many customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.operators.ranking import cut_points, ranked_values, tier_of
from custvalue.operators.report import share_pct
from custvalue.plans.workspace import materialize

def measures() -> dict[str, Column]:
    """The three measures, oriented so that larger is better (recency is negated)."""
    return {
        "r": -F.col("recency_dt").cast("double"),
        "f": F.col("frequency").cast("double"),
        "m": F.try_divide(F.col("monetary_value"), F.col("frequency")),
    }


def _finish(base: DataFrame, tier_cols: dict[str, Column], tiers: int,
            keep: tuple[str, ...] = ()) -> DataFrame:
    r, f, m = tier_cols["r"], tier_cols["f"], tier_cols["m"]
    tiered = base.select("customer_id", *keep, r.alias("r_tier"), f.alias("f_tier"),
                         m.alias("m_tier"))
    return tiered.select(
        "customer_id",
        *keep,
        "r_tier",
        "f_tier",
        "m_tier",
        F.concat_ws("", "r_tier", "f_tier", "m_tier").alias("rfm_code"),
        ((F.col("r_tier") == tiers) & (F.col("f_tier") == tiers) & (F.col("m_tier") == tiers))
        .alias("high_value"),
    )


def rfm_tiers(valued: DataFrame, tiers: int = 5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exact quantile tiers of recency, frequency and spend per purchase.

    Columns named in ``keep`` are carried along, so callers need no join to relate the tiers
    to other per-customer values.
    """
    base = materialize(
        valued.select("customer_id", *keep,
                      *[expr.alias(f"_{k}") for k, expr in measures().items()])
    )
    cuts = cut_points(ranked_values(base, {k: f"_{k}" for k in measures()}), tiers)
    tier_cols = {k: tier_of(F.col(f"_{k}"), cuts.get(k, [])) for k in measures()}
    return _finish(base, tier_cols, tiers, keep)


def rfm_tiers_approx(valued: DataFrame, tiers: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Tiers from approximate quantile cut points (rank error about 1 / accuracy).

    The cut points are one aggregate over the customers, attached as a scalar subquery.
    """
    fractions = [k / tiers for k in range(1, tiers)]
    base = valued.select("customer_id", *[expr.alias(f"_{k}") for k, expr in measures().items()])
    cuts = base.agg(
        F.struct(
            *[F.percentile_approx(f"_{k}", fractions, accuracy).alias(k) for k in measures()]
        ).alias("q")
    ).scalar()
    tier_cols = {k: _approx_tier(F.col(f"_{k}"), cuts[k], tiers) for k in measures()}
    return _finish(base, tier_cols, tiers)


def _approx_tier(value: Column, cuts: Column, tiers: int) -> Column:
    reached = F.lit(0)
    for k in range(1, tiers):
        reached = reached + F.when(value > F.element_at(cuts, k), 1).otherwise(0)
    return F.when(value.isNotNull(), F.lit(1) + reached).cast("int")


def rfm_by_segment(scored: DataFrame, tiers: int = 5) -> DataFrame:
    """Customers per (segment, RFM code) and their share of the segment.

    The segment rides along through the tier computation, so no join is needed.
    """
    coded = rfm_tiers(scored, tiers, keep=("kc_monetary_value",))
    agg = coded.groupBy(
        F.col("kc_monetary_value").cast("int").alias("cluster_number"), "rfm_code"
    ).agg(F.count(F.lit(1)).alias("customers"))
    seg_total = F.sum("customers").over(Window.partitionBy("cluster_number"))
    return agg.select(
        "cluster_number",
        "rfm_code",
        "customers",
        share_pct(F.col("customers"), seg_total).alias("share_of_segment"),
    )
