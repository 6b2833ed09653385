"""Laws of the learned models, checked by brute force on the collected results."""

import os

import numpy as np
from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.operators.learning import CLUSTER_FEATURES


def test_fit_segments_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    valued = jobs.valued(spark, data_dir).select("customer_id", *CLUSTER_FEATURES).toPandas()
    clusters = jobs.fit_segments(spark, data_dir).toPandas()
    df = valued.merge(clusters, on="customer_id")
    assert len(df) == len(valued)
    x = df[list(CLUSTER_FEATURES)].astype(float).to_numpy()
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    k = min(11, len({tuple(r) for r in z}))
    labels = df["cluster"].to_numpy()
    assert sorted(set(labels)) == list(range(1, k + 1))
    centroids = np.array([z[labels == c].mean(axis=0) for c in range(1, k + 1)])
    d = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels - 1]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    spend = [df.loc[labels == c, "monetary_value"].mean() for c in range(1, k + 1)]
    assert spend == sorted(spend)


def test_learned_rules_reproduce_segments(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = jobs.scored(spark, data_dir).select("customer_id", "kc_monetary_value")
    first = jobs.learn_segment_rules(spark, data_dir)
    joined = first.join(scored, "customer_id")
    odd = scored.where(F.pmod("customer_id", F.lit(2)) == 1).count()
    assert joined.count() == first.count() == odd
    accuracy = joined.agg(F.avg((F.col("predicted_segment") == F.col("kc_monetary_value"))
                                .cast("double"))).first()[0]
    assert accuracy >= 0.9
    again = jobs.learn_segment_rules(spark, data_dir)
    assert first.exceptAll(again).count() == 0
