"""Segmentation and classification jobs built on Spark ML."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators import forecast
from tagweave.operators import lines as L
from tagweave.operators import ml as M
from tagweave.operators import orders as O
from tagweave.operators import scores as S
from tagweave.operators import web as W
from tagweave.plans.common import DEFAULT_AS_OF, materialize, open_tables, rules_of, tag_and_publish
from tagweave.session import new_output_path, shared_dir
from tagweave.sources.logs import member_views
from tagweave.sources.warehouse import files_stamp

log = logging.getLogger(__name__)

CUSTOMER_VALUE, ACTIVITY, PROMOTION = 40, 41, 42
SHOPPING_GENDER = 28
EMBEDDING_K = 10
TEST_EVERY = 5  # rows with vec_id divisible by this form the test set


# --- models saved per tag, date and input -------------------------------------

def model_path(spark: SparkSession, name: str, as_of, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/tagweave/models/{name}/{as_of:%Y%m%d}/{tag}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def fit_or_load(estimator, features: DataFrame, path: str, loader):
    """Load the model saved at ``path`` if present, else fit it and save it there.

    Training and prediction can then run as separate jobs on the same date.
    """
    spark = features.sparkSession
    if _exists(spark, path):
        return loader.load(path)
    model = estimator.fit(features)
    model.write().overwrite().save(path)
    return model


# --- value tiers ---------------------------------------------------------------

def rfm_scores_of(t, as_of: dt.date) -> DataFrame:
    return S.rfm_scores(O.rfm_metrics(t.orders(), as_of))


def rfe_scores_of(t, as_of: dt.date) -> DataFrame:
    return S.rfe_scores(W.rfe_metrics(member_views(t.logs()), as_of))


def psm_scores_of(t, as_of: dt.date) -> DataFrame:
    return O.psm_score(t.orders())


class ValueModel(NamedTuple):
    name: str
    scores: Callable[..., DataFrame]
    columns: tuple[str, ...]


VALUE_MODELS = {
    CUSTOMER_VALUE: ValueModel("customer_value", rfm_scores_of, ("r_score", "f_score", "m_score")),
    ACTIVITY: ValueModel("activity", rfe_scores_of, ("r_score", "f_score", "e_score")),
    PROMOTION: ValueModel("promotion_sensitivity", psm_scores_of, ("psm",)),
}


def weighted_points(scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct combination of scores once, with its number of members as ``weight``.

    Scores take few values, so models are fitted on a few points, not on all members.
    """
    return M.assemble(scores.groupBy(*columns).agg(F.count("*").cast("double").alias("weight")), columns)


def segment(spark: SparkSession, data_dir: str, parent: int, publish_tags: bool = True,
            as_of: dt.date = DEFAULT_AS_OF):
    """Cluster a value model's scores with k = number of the tag's rules.

    The fitted model is saved per tag, as-of date and input, and reused by
    later runs; clusters are ranked by centre sum and mapped to the rules.
    """
    t = open_tables(spark, data_dir)
    rules = rules_of(t, parent)[parent]
    value = VALUE_MODELS[parent]
    scores = materialize(value.scores(t, as_of), value.name)
    features = M.assemble(scores, value.columns)
    path = model_path(spark, value.name, as_of, t.data_dir)
    model = fit_or_load(M.kmeans(len(rules)).setWeightCol("weight"),
                        weighted_points(scores, value.columns), path, KMeansModel)
    out = M.tiers(features, model, rules)
    if publish_tags:
        out = (tag_and_publish(t, out, parent, as_of)
               .join(M.rank_centres(model, rules, spark).select("tag_id", "rank"), "tag_id")
               .select("user_id", "tag_id", "rank"))
    return out, model, features, rules


def tag_customer_value(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Seven value tiers from k-means over RFM scores."""
    return segment(spark, data_dir, CUSTOMER_VALUE, as_of=as_of)[0]


def tag_activity(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active / declining / dormant / lost from k-means over web RFE scores."""
    return segment(spark, data_dir, ACTIVITY, as_of=as_of)[0]


def tag_promo_sensitivity(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Five promotion-sensitivity levels from one-dimensional k-means over PSM."""
    return segment(spark, data_dir, PROMOTION, as_of=as_of)[0]


def join_cluster_rank(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer-value clusters ranked by centre sum and mapped to the tier rules."""
    _, model, _, rules = segment(spark, data_dir, CUSTOMER_VALUE, publish_tags=False, as_of=as_of)
    return M.rank_centres(model, rules, spark)


def cluster_summary(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Least and greatest total RFM score in each customer-value cluster."""
    _, model, features, rules = segment(spark, data_dir, CUSTOMER_VALUE, publish_tags=False, as_of=as_of)
    ranked = M.rank_centres(model, rules, spark)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (model.transform(features).groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count("*").alias("members"), F.min(total).alias("min_score"),
                 F.max(total).alias("max_score"))
            .join(F.broadcast(ranked), "cluster")
            .select("cluster", "rank", "tag_id", "members", "min_score", "max_score"))


def ml_fit_or_load(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Predict customer-value clusters with the day's saved model (fitted if absent)."""
    t = open_tables(spark, data_dir)
    features = M.assemble(rfm_scores_of(t, as_of), VALUE_MODELS[CUSTOMER_VALUE].columns)
    path = model_path(spark, "customer_value_rfm", as_of, t.data_dir)
    model = fit_or_load(M.kmeans(7), features, path, KMeansModel)
    return model.transform(features).select("user_id", F.col("cluster").cast("int"))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, data_dir)
    return rfm_scores_of(t, as_of)


def rfe_scores(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, data_dir)
    return rfe_scores_of(t, as_of)


def rfe_total_score(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = open_tables(spark, data_dir)
    return S.six_point_total(W.daily_visits(member_views(t.logs())), as_of)


def ml_minmax_scale(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM metrics scaled to [0, 1] per feature."""
    t = open_tables(spark, data_dir)
    return M.minmax_scaled(O.rfm_metrics(t.orders(), as_of), ["r", "f", "m"], "user_id")


# --- embeddings ------------------------------------------------------------------

def _embeddings(t) -> DataFrame:
    return M.array_features(t.read("embeddings"), "embedding")


def _split(df: DataFrame):
    test = F.col("vec_id") % TEST_EVERY == 0
    return df.filter(~test & F.col("label").isNotNull()), df.filter(test)


def ml_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 10) over the embeddings; the centres are saved with the model."""
    t = open_tables(spark, data_dir)
    feats = _embeddings(t)
    model = M.kmeans(EMBEDDING_K).fit(feats)
    model.save(new_output_path(spark, "models", "embedding_kmeans"))
    return model.transform(feats).select("vec_id", F.col("cluster").cast("int"))


def ml_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of k-means for k = 2..10 and the elbow choice."""
    curve, _, _ = M.k_sweep(_embeddings(open_tables(spark, data_dir)))
    return spark.createDataFrame(curve, "k int, cost double, chosen boolean")


def ml_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means with the same sweep; assignments at the chosen k."""
    feats = _embeddings(open_tables(spark, data_dir))
    curve, chosen, models = M.k_sweep(feats, bisecting=True)
    return (models[chosen].transform(feats)
            .select("vec_id", F.col("cluster").cast("int"), F.lit(chosen).alias("k")))


def _with_incomplete(t, predicted: DataFrame) -> DataFrame:
    """Predictions of all test rows: NULL for those without a complete vector."""
    rest = t.read("embeddings").filter((F.col("vec_id") % TEST_EVERY == 0) & ~M.is_complete("embedding"))
    return predicted.select("vec_id", F.col("prediction").cast("int")).unionByName(
        rest.select("vec_id", F.lit(None).cast("int").alias("prediction")))


def _report(name: str, predicted: DataFrame) -> None:
    log.info("%s test accuracy %.4f", name, M.accuracy(predicted))


def ml_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (Gini, depth 5, 32 bins) on the embeddings; held-out predictions."""
    t = open_tables(spark, data_dir)
    train, test = _split(_embeddings(t))
    model = M.tree_classifier(5, 32).fit(train)
    pred = model.transform(test)
    _report("decision tree", pred)
    return _with_incomplete(t, pred)


def ml_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees (depth 5) on the embeddings; held-out predictions."""
    t = open_tables(spark, data_dir)
    train, test = _split(_embeddings(t))
    model = M.forest_classifier(20, 5).fit(train)
    pred = model.transform(test)
    _report("random forest", pred)
    return _with_incomplete(t, pred)


def ml_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on min-max scaled embeddings; held-out predictions."""
    t = open_tables(spark, data_dir)
    feats = _embeddings(t)
    scaled = (MinMaxScaler(inputCol="features", outputCol="scaled").fit(feats).transform(feats)
              .withColumn("x", vector_to_array(F.col("scaled"))))
    train, test = _split(scaled)
    dim = len(feats.select("features").first()["features"])
    model = M.naive_bayes_fit(train, dim)
    pred = test.select("vec_id", "label", M.naive_bayes_predict(test, model).alias("prediction"))
    _report("naive bayes", pred)
    return _with_incomplete(t, pred)


def ml_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings projected on their four leading principal components."""
    return M.pca_projection(_embeddings(open_tables(spark, data_dir)), 4).select("vec_id", "pc")


def ml_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding divided by its L1 norm and by its largest absolute value."""
    e = open_tables(spark, data_dir).read("embeddings")
    x = F.col("embedding").cast("array<double>")
    bad = x.isNull() | F.exists(x, lambda v: v.isNull())
    l1 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.abs(v))
    linf = F.aggregate(x, F.lit(0.0), lambda acc, v: F.greatest(acc, F.abs(v)))

    def scaled(norm):
        return F.when(bad, F.lit(None)).otherwise(
            F.transform(x, lambda v: F.when(norm == 0, F.lit(0.0)).otherwise(v / norm)))
    return e.select("vec_id", scaled(l1).alias("l1"), scaled(linf).alias("linf"))


# --- order-line features -----------------------------------------------------------

def ml_weak_label(spark: SparkSession, data_dir: str) -> DataFrame:
    g = open_tables(spark, data_dir).lines()
    return g.select("id", L.weak_label(F.col("og_color"), F.col("product_type")).alias("label"))


def ml_split(spark: SparkSession, data_dir: str) -> DataFrame:
    g = open_tables(spark, data_dir).lines()
    return g.select("id", M.hash_split(F.col("id")).alias("part"))


def ml_encode_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    g = open_tables(spark, data_dir).lines()
    coded = g.select("id", L.dictionary_code(F.col("og_color"), L.COLOUR_CODES).alias("color_code"),
                     L.dictionary_code(F.col("product_type"), L.TYPE_CODES).alias("type_code"))
    return coded.filter((F.col("color_code") != 0) & (F.col("type_code") != 0))


def ml_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colours indexed by frequency (ties by text) with StringIndexer."""
    g = open_tables(spark, data_dir).lines().filter(F.col("og_color").isNotNull())
    model = StringIndexer(inputCol="og_color", outputCol="idx",
                          stringOrderType="frequencyDesc").fit(g)
    counts = g.groupBy("og_color").agg(F.count("*").alias("lines"))
    return model.transform(counts).select("og_color", "lines", F.col("idx").cast("int"))


INDEXED_LINE_FEATURES = ("cate_id", "brand_id", "number")


def ml_index_vector(spark: SparkSession, data_dir: str, max_categories: int = 32) -> DataFrame:
    """Categorical line features (at most 32 values) and their value indices."""
    g = open_tables(spark, data_dir).lines()
    feats = M.assemble(g, list(INDEXED_LINE_FEATURES))
    model = VectorIndexer(inputCol="features", outputCol="indexed",
                          maxCategories=max_categories).fit(feats)
    rows = [(INDEXED_LINE_FEATURES[f], float(v), int(i))
            for f, values in model.categoryMaps.items() for v, i in values.items()]
    return spark.createDataFrame(rows, "feature string, value double, idx int")


# --- shopping gender -----------------------------------------------------------------

def _gender_votes(t) -> DataFrame:
    rules = rules_of(t, SHOPPING_GENDER)[SHOPPING_GENDER]
    return L.share_vote_tags(t.lines(), t.orders(), rules), rules


def ml_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the shopping-gender vote with members' stated gender."""
    t = open_tables(spark, data_dir)
    votes, rules = _gender_votes(t)
    text = {r.tag_id: r.text for r in rules}
    rule_value = F.create_map(*[x for k, v in text.items() for x in (F.lit(k), F.lit(v))])
    m = t.members().filter(F.col("gender").isin(1, 2)).select(F.col("id").alias("user_id"), "gender")
    cmp = (votes.filter(F.col("tag_id").isNotNull()).join(m, "user_id")
           .select((F.try_element_at(rule_value, F.col("tag_id")).try_cast("int") == F.col("gender"))
                   .cast("int").alias("ok")))
    agg = cmp.agg(F.count("*").alias("n"), F.avg("ok").alias("accuracy"))
    return agg.select("n", F.col("accuracy").cast("double"),
                      (F.lit(1.0) - F.col("accuracy")).alias("error"))


def ml_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the female line share for members' stated female gender."""
    t = open_tables(spark, data_dir)
    votes, _ = _gender_votes(t)
    m = t.members().filter(F.col("gender").isin(1, 2)).select(
        F.col("id").alias("user_id"), (F.col("gender") == 2).cast("int").alias("y"))
    scored = votes.filter(F.col("share1").isNotNull()).join(m, "user_id").select("share1", "y")
    counts = scored.agg(F.sum("y").alias("p"), F.count("*").alias("n")).first()
    pos = int(counts["p"] or 0)
    neg = int(counts["n"]) - pos
    value = M.auc(scored, "share1", "y") if pos and neg else None
    return spark.createDataFrame([(pos, neg, value)], "positives bigint, negatives bigint, auc double")


GENDER_FEATURES = ("og_color", "product_type")
ACCURACY_GATE = 0.8


def tag_shopping_gender(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Learn the weak label with a tree, score every line, vote per member.

    There are few kinds of lines (pairs of colour and type), so lines are counted per member
    and kind; the tree learns from the weighted kinds and scores each once.  Tags are
    published only when train and test accuracy both exceed 0.8.
    """
    t = open_tables(spark, data_dir)
    rules = rules_of(t, SHOPPING_GENDER)[SHOPPING_GENDER]
    norm = lambda c: F.coalesce(L.normalised(F.col(c)), F.lit("unknown")).alias(c)
    lines = L.lines_with_buyer(t.lines(), t.orders(), "id", "og_color", "product_type").select(
        "member_id", norm("og_color"), norm("product_type"), M.hash_split(F.col("id")).alias("part"))
    counts = materialize(lines.groupBy("member_id", "part", *GENDER_FEATURES).agg(F.count("*").alias("weight")), "line_kinds")
    kinds = materialize(counts.groupBy("part", *GENDER_FEATURES).agg(F.sum("weight").alias("weight")).withColumn(
        "label", L.weak_label(*map(F.col, GENDER_FEATURES)).cast("double")), "weighted_kinds")
    # A tree needs a bin for each category and one for categories it has not seen.
    bins = max(24, max(kinds.agg(*[F.count_distinct(c) for c in GENDER_FEATURES]).first()) + 1)
    model: PipelineModel = M.categorical_tree_pipeline(GENDER_FEATURES, 7, bins).fit(kinds.filter(F.col("part") == "train"))
    scored = model.transform(kinds)
    right = F.when(F.col("label") == F.col("prediction"), F.col("weight")).otherwise(0)
    acc = {r["part"]: r["a"] for r in scored.groupBy("part").agg((F.sum(right) / F.sum("weight")).alias("a")).collect()}
    log.info("shopping gender accuracy: train %.4f test %.4f", acc.get("train", 0), acc.get("test", 0))
    classes = scored.select(*GENDER_FEATURES, F.col("prediction").cast("int").alias("p")).distinct()
    votes = L.share_vote(counts.join(classes, [*GENDER_FEATURES]), "p", rules, weight="weight")
    tags = votes.filter(F.col("tag_id").isNotNull()).select("user_id", "tag_id")
    if acc.get("train", 0) > ACCURACY_GATE and acc.get("test", 0) > ACCURACY_GATE:
        tags = tag_and_publish(t, tags, SHOPPING_GENDER, as_of)
    else:
        log.warning("shopping gender tags not written: accuracy gate not met")
    return tags


FORECAST_FROM = dt.date(2019, 8, 1)
FORECAST_DAYS = 30


def purchase_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Probability that each member registered before ``as_of`` buys within 30 days from then.

    The model learns who bought in the 30 days up to ``as_of`` from what was known before
    them; it is saved under its date.  If no one was registered by then, nothing can be
    learned, and every probability is 0.5.
    """
    t = open_tables(spark, data_dir)
    members, orders = t.members(), t.orders()
    span = dt.timedelta(days=FORECAST_DAYS)
    earlier = forecast.with_answers(forecast.buying_habits(members, orders, as_of - span), orders, as_of - span, as_of)
    habits = forecast.buying_habits(members, orders, as_of)
    if earlier.isEmpty():
        return habits.select("user_id", F.lit(0.5).alias("probability"))
    path = model_path(spark, "purchase_forecast", as_of, f"{t.data_dir} {files_stamp(spark, t.path('members'), t.path('shop_orders'))}")
    model = fit_or_load(forecast.purchase_model(), earlier, path, PipelineModel)
    scored = materialize(model.transform(habits).select(
        "user_id", vector_to_array("probability")[1].alias("probability")), "purchase-forecast")
    seen = forecast.with_answers(scored, orders, as_of, as_of + span)
    if seen.select("label").distinct().count() == 2:
        log.info("purchase forecast of %s: area under the ROC curve %.4f", as_of, M.auc(seen, "probability", "label"))
    return scored
