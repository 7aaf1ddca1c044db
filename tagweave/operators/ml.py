"""Spark ML steps of the segmentation and classification tags.

Estimators come from ``pyspark.ml``; fitting is distributed over the
feature DataFrame.  Only fitted models reach the driver, and they are
bounded by k x dimensions (centres) or classes x dimensions (naive Bayes).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import BisectingKMeans, KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tagweave.operators.rules import Rule

log = logging.getLogger(__name__)

KMEANS_SEED = 10
KMEANS_ITERATIONS = 10


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector of ``cols``; rows holding a NULL are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def is_complete(col: str) -> Column:
    """Whether an array is there and holds no NULL; never NULL itself."""
    return F.coalesce(F.forall(F.col(col), lambda x: x.isNotNull()), F.lit(False))


def array_features(df: DataFrame, col: str, out: str = "features") -> DataFrame:
    """An ``array<float>`` column as an ML vector; NULL arrays or elements are skipped."""
    return df.filter(is_complete(col)).withColumn(out, array_to_vector(F.col(col).cast("array<double>")))


def kmeans(k: int, seed: int = KMEANS_SEED, max_iter: int = KMEANS_ITERATIONS,
           features: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features,
                  predictionCol="cluster", distanceMeasure="euclidean")


def rank_centres(model: KMeansModel, rules: Sequence[Rule], spark) -> DataFrame:
    """``(cluster, centre_sum, rank, tag_id)``: centres by coordinate sum, highest first.

    Rank i takes the rule with the i-th smallest ``ord``.  The table has at
    most k rows, so it is built on the driver and broadcast.
    """
    centres = [float(sum(c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: (-centres[i], i))
    ordered_rules = sorted(rules, key=lambda r: (r.ord, r.tag_id))
    rows = [(i, centres[i], rank + 1,
             ordered_rules[rank].tag_id if rank < len(ordered_rules) else None)
            for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "cluster int, centre_sum double, rank int, tag_id bigint")


def tiers(features: DataFrame, model: KMeansModel, rules: Sequence[Rule]) -> DataFrame:
    """``(user_id, tag_id, rank)``: each member's cluster mapped to its ranked rule."""
    ranked = rank_centres(model, rules, features.sparkSession)
    predicted = model.transform(features).select("user_id", F.col("cluster").cast("int"))
    return (predicted.join(F.broadcast(ranked), "cluster")
            .select("user_id", "tag_id", "rank"))


def kmeans_cost(model) -> float:
    return float(model.summary.trainingCost)


def elbow(ks: Sequence[int], costs: Sequence[float]) -> int:
    """k farthest below the straight line from the first to the last cost."""
    if len(ks) < 3:
        return ks[0]
    x0, y0, x1, y1 = ks[0], costs[0], ks[-1], costs[-1]
    best, best_d = ks[0], float("-inf")
    for k, c in zip(ks, costs):
        line = y0 + (y1 - y0) * (k - x0) / (x1 - x0)
        d = line - c
        if d > best_d:
            best, best_d = k, d
    return best


def k_sweep(features: DataFrame, ks: Sequence[int] = range(2, 11), max_iter: int = 20,
            bisecting: bool = False, seed: int = KMEANS_SEED):
    """Fit every k; return ``(curve rows, chosen k, models by k)``."""
    features = features.select("features", *[c for c in features.columns if c != "features"])
    features.cache()
    try:
        models, costs = {}, []
        for k in ks:
            est = (BisectingKMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="cluster")
                   if bisecting else kmeans(k, seed=seed, max_iter=max_iter))
            m = est.fit(features)
            models[k] = m
            costs.append(kmeans_cost(m))
        chosen = elbow(list(ks), costs)
        return [(k, c, k == chosen) for k, c in zip(ks, costs)], chosen, models
    finally:
        features.unpersist()


def minmax_scaled(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Each of ``cols`` scaled to [0, 1] over all rows (constant features give 0.5)."""
    v = assemble(df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]), cols, "raw")
    scaled = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(v).transform(v)
    arr = vector_to_array(F.col("scaled"))
    return scaled.select(key, *[arr[i].alias(f"{c}_s") for i, c in enumerate(cols)])


def hash_split(key: Column, train_share: float = 0.7, buckets: int = 10_000) -> Column:
    """'train' or 'test' from a hash of the key: repeatable under any partitioning."""
    return F.when(F.pmod(F.xxhash64(key), F.lit(buckets)) < int(train_share * buckets),
                  F.lit("train")).otherwise(F.lit("test"))


def accuracy(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = predicted.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def tree_classifier(depth: int = 5, bins: int = 32, impurity: str = "gini",
                    label: str = "label") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=depth,
                                  maxBins=bins, impurity=impurity, seed=KMEANS_SEED)


def forest_classifier(trees: int = 20, depth: int = 5, seed: int = KMEANS_SEED,
                      label: str = "label") -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees,
                                  maxDepth=depth, impurity="gini", seed=seed)


def categorical_tree_pipeline(cols: Sequence[str], depth: int, bins: int,
                              label: str = "label", weight: str = "weight") -> Pipeline:
    """Index text columns as categories, assemble them, learn a tree from weighted rows."""
    idx = [f"{c}_idx" for c in cols]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(cols), outputCols=idx, handleInvalid="keep"),
        VectorAssembler(inputCols=idx, outputCol="features"),
        tree_classifier(depth, bins, "gini", label).setWeightCol(weight)])


def pca_projection(features: DataFrame, k: int = 4) -> DataFrame:
    model = PCA(k=k, inputCol="features", outputCol="pcv").fit(features)
    return model.transform(features).withColumn("pc", vector_to_array(F.col("pcv")))


def auc(scored: DataFrame, score: str, label: str) -> float:
    """Exact area under the ROC curve (no binning; ties count one half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                           F.col(label).cast("double").alias(label))))


# --- multinomial naive Bayes with unsmoothed class priors --------------------

def naive_bayes_fit(train: DataFrame, dim: int, smoothing: float = 1.0,
                    features: str = "x", label: str = "label"):
    """Per-class log prior and log feature weights, aggregated by class.

    One ``groupBy(label)`` with a sum per dimension; the model has
    classes x dimensions numbers and is collected behind that bound.
    """
    sums = [F.sum(F.col(features)[j]).alias(f"s{j}") for j in range(dim)]
    rows = train.groupBy(label).agg(F.count("*").alias("n"), *sums).collect()
    total = sum(r["n"] for r in rows)
    model = []
    for r in sorted(rows, key=lambda r: r[label]):
        s = [float(r[f"s{j}"] or 0.0) for j in range(dim)]
        sc = sum(s)
        prior = math.log(r["n"] / total)
        theta = [math.log((sj + smoothing) / (sc + smoothing * dim)) for sj in s]
        model.append((r[label], prior, theta))
    return model


def naive_bayes_predict(df: DataFrame, model, features: str = "x") -> Column:
    """Class with the highest log posterior; ties go to the smallest label."""
    x = F.col(features)
    scored = []
    for lab, prior, theta in model:
        th = F.array(*[F.lit(t) for t in theta])
        dot = F.aggregate(F.zip_with(x, th, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        scored.append(F.struct((dot + F.lit(prior)).alias("s"), F.lit(-int(lab)).alias("neg")))
    best = F.array_max(F.array(*scored))
    return (-best["neg"]).cast("int")
