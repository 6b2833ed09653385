"""Learned customer models: clusters from RFM values and a classifier of rule segments.

Both train with Spark ML on the cluster.  The driver only ever holds model-sized state:
k centroids, feature means, or a fitted tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.operators.segments import FEATURES, segment_rule_features
from custvalue.plans.workspace import materialize

CLUSTER_FEATURES = ("frequency", "recency_dt", "monetary_value")

# Figures quoted beside the shipped segment model: predictive power (KI) and prediction
# confidence (KR).
QUOTED_PREDICTIVE_POWER = 0.741
QUOTED_PREDICTION_CONFIDENCE = 0.917


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``z_<col>`` = (x - mean) / sample stddev over all rows (0 for a constant column)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
        out = out.withColumn(f"z_{c}", z)
    return out


def _sq_dist(cols: Sequence[str], center: Sequence[float]) -> Column:
    out = F.lit(0.0)
    for c, v in zip(cols, center):
        out = out + (F.col(c) - F.lit(float(v))) ** 2
    return out


def _nearest(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest center (lowest index on ties)."""
    dists = F.array(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i"))
                      for i, c in enumerate(centers)])
    return F.array_min(dists)["i"]


def fit_segments(valued: DataFrame, k: int = 11, seed: int = 42, max_rounds: int = 1_000) -> DataFrame:
    """Cluster customers on standardized frequency, recency and spend.

    Spark ML's k-means seeds and fits the clusters; a few more Lloyd rounds then run to a
    fixed point, so every customer ends nearest to the mean of its own cluster, and an empty
    cluster is re-seeded with the customer farthest from its centroid.  Clusters are
    numbered 1..k by ascending mean spend of their members (ties: lower centroid frequency).
    """
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    base = materialize(standardize(valued.select("customer_id", *CLUSTER_FEATURES),
                                   CLUSTER_FEATURES))
    k = min(k, base.select(*zcols).distinct().count())
    if k == 0:
        return base.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    vectors = VectorAssembler(inputCols=zcols, outputCol="features").transform(base)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-12, featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    previous = None
    for _ in range(max_rounds):
        assigned = base.withColumn("cluster", _nearest(zcols, centers))
        moved = _nearest(zcols, previous) != F.col("cluster") if previous else F.lit(True)
        stats = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
            F.count_if(moved).alias("moved"), *[F.avg(c).alias(c) for c in zcols]).collect()}
        empty = [i for i in range(k) if i not in stats]
        if empty:
            # Move the customer farthest from its own centroid into the first empty cluster.
            own = F.element_at(F.array(*[_sq_dist(zcols, c) for c in centers]), F.col("cluster") + 1)
            far = assigned.orderBy(F.desc(own), F.asc("customer_id")).select(*zcols).first()
            previous, centers = None, [*centers]
            centers[empty[0]] = [float(far[c]) for c in zcols]
            continue
        if not any(r["moved"] for r in stats.values()):
            break
        previous, centers = centers, [[float(stats[i][c]) for c in zcols] for i in range(k)]
    else:
        raise RuntimeError(f"customers still changed clusters after {max_rounds} rounds")
    assigned = materialize(base.withColumn("cluster", _nearest(zcols, centers)))
    order = assigned.groupBy("cluster").agg(F.avg("monetary_value").alias("m")).collect()
    ranked = sorted(order, key=lambda r: (r["m"], centers[r["cluster"]][0]))
    label = F.element_at(
        F.create_map(*[x for rank, r in enumerate(ranked) for x in (F.lit(r["cluster"]), F.lit(rank + 1))]),
        F.col("cluster"),
    )
    return assigned.select("customer_id", label.cast("int").alias("cluster"))


def _feature_vector(df: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(-1.0)).alias(f) for f in FEATURES]
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        df.select("customer_id", *[c for c in df.columns if c == "label"], *cols)
    )


def _tree(max_depth: int = 20, max_bins: int = 1024, seed: int = 7) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=max_bins,
        minInstancesPerNode=1, seed=seed,
    )


def _split(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = scored.withColumn("label", F.col("kc_monetary_value").cast("double"))
    data = materialize(_feature_vector(segment_rule_features(labelled, "label")))
    even = F.pmod(F.col("customer_id"), F.lit(2)) == 0
    return data.where(even), data.where(~even)


def learn_segment_rules(scored: DataFrame) -> DataFrame:
    """Train a decision tree on customers with even id to reproduce the rule segments from
    the rule features, and predict the segment of customers with odd id."""
    train, test = _split(scored)
    if train.isEmpty():
        return test.select("customer_id", F.lit(None).cast("int").alias("predicted_segment"))
    model = _tree().fit(train)
    return model.transform(test).select(
        "customer_id", F.col("prediction").cast("int").alias("predicted_segment")
    )


def model_quality_scores(scored: DataFrame) -> DataFrame:
    """Predictive power and prediction confidence of the learned segment classifier.

    Predictive power (KI) is the class-weighted one-vs-rest Gini coefficient (2 AUC - 1) on
    held-out customers (odd ids); prediction confidence (KR) is 1 minus the gap between the
    Gini on the training customers and on the held-out ones.  Accuracy is reported too.  The
    figures quoted beside the shipped model are listed for comparison.  Without customers to train on
    the values are NULL.
    """
    train, test = _split(scored)
    if train.isEmpty():
        return _quality_table(scored, None, None, None)
    model = _tree().fit(train)
    scored_sets = {name: materialize(model.transform(df).withColumn(
        "p", vector_to_array("probability"))) for name, df in (("train", train), ("test", test))}
    labels = sorted(int(r[0]) for r in train.select("label").distinct().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="is_c",
                                              metricName="areaUnderROC")
    gini = {}
    for name, df in scored_sets.items():
        counts = dict((int(r["label"]), r["n"]) for r in df.groupBy("label").agg(
            F.count(F.lit(1)).alias("n")).collect())
        total, acc = sum(counts.values()), 0.0
        for lab in labels:
            n_pos = counts.get(lab, 0)
            if n_pos == 0 or n_pos == total:
                continue
            one = df.select(F.element_at("p", int(lab) + 1).alias("score"),
                            (F.col("label") == lab).cast("double").alias("is_c"))
            acc += n_pos / total * (2 * evaluator.evaluate(one) - 1)
        gini[name] = acc
    accuracy = scored_sets["test"].agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    ki, ki_train = gini["test"], gini["train"]
    kr = 1 - abs(ki_train - ki)
    return _quality_table(scored, float(ki), float(kr), float(accuracy or 0.0))


def _quality_table(
    scored: DataFrame, power: float | None, confidence: float | None, accuracy: float | None
) -> DataFrame:
    rows = [("predictive_power", power, QUOTED_PREDICTIVE_POWER),
            ("prediction_confidence", confidence, QUOTED_PREDICTION_CONFIDENCE),
            ("holdout_accuracy", accuracy, None)]
    return scored.sparkSession.createDataFrame(rows, "metric STRING, value DOUBLE, quoted DOUBLE")
