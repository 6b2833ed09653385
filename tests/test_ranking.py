"""Exact ranks and quantiles against numpy."""

import math

import numpy as np

from custvalue.operators.ranking import quantiles, ranked_groups


def test_ranks_and_quantiles_of_many_groups(spark):
    rng = np.random.default_rng(3)
    groups = {g: rng.integers(0, 1 + g * 7, 1 + g * 3).astype(float).tolist() for g in range(60)}
    groups[None] = [2.0, 1.0, 1.0]
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    ranked = ranked_groups(spark.createDataFrame(rows, "m INT, v DOUBLE").repartition(5))
    for r in ranked.collect():
        values = groups[r.m]
        assert (r.cnt, r.below, r.n) == (
            values.count(r.v), sum(v < r.v for v in values), len(values)
        )
    found = {r.m: r.q for r in quantiles(ranked, (0.1, 0.5, 0.75)).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(found[g], np.quantile(values, (0.1, 0.5, 0.75)))


def test_nan_ranks_above_all_other_values(spark):
    pairs = spark.createDataFrame([("a", v) for v in (math.nan, 1.0, math.inf)], "m STRING, v DOUBLE")
    found = quantiles(ranked_groups(pairs), (0.0, 0.5, 1.0)).first().q
    assert found[:2] == [1.0, math.inf] and math.isnan(found[2])
