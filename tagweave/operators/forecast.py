"""How likely members are to buy soon, learned from the same question asked earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

#: Purchases are counted over so many days before the date of the question.
LOOK_BACK = (7, 30, 90, 180)
FEATURES = [*(f"bought_{days}" for days in LOOK_BACK), "pause", "tenure"]
DAY = 86_400


def midnight(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY


def paid_between(start: dt.date, end: dt.date) -> Column:
    return (F.col("pay_time") >= midnight(start)) & (F.col("pay_time") < midnight(end))


def buying_habits(members: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """``user_id`` and ``FEATURES`` of each member registered before ``day``, from what was known then.

    Only registrations and payments are used: an order's status and a member's last login
    show the present, whatever ``day`` is.
    """
    first = day - dt.timedelta(days=max(LOOK_BACK))
    habits = orders.filter(paid_between(first, day)).groupBy(F.col("member_id").alias("user_id")).agg(
        *[F.count_if(F.col("pay_time") >= midnight(day - dt.timedelta(days=n))).alias(f"bought_{n}") for n in LOOK_BACK],
        F.max("pay_time").alias("last"))
    known = members.filter(F.col("register_time") < midnight(day)).select(F.col("id").alias("user_id"), "register_time")
    age = lambda since: F.log1p((F.lit(midnight(day)) - since) / DAY)
    return known.join(habits, "user_id", "left").select(
        "user_id", *[F.log1p(F.coalesce(F.col(f"bought_{n}"), F.lit(0))).alias(f"bought_{n}") for n in LOOK_BACK],
        age(F.coalesce("last", F.lit(midnight(first)))).alias("pause"),
        F.least(age(F.col("register_time")), F.log1p(F.lit(float(max(LOOK_BACK))))).alias("tenure"))


def with_answers(habits: DataFrame, orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add ``label``: 1 for members who bought from ``start`` until before ``end``."""
    buyers = orders.filter(paid_between(start, end)).select(F.col("member_id").alias("user_id"), F.lit(1.0).alias("label")).distinct()
    return habits.join(buyers, "user_id", "left").fillna(0.0, ["label"])


def purchase_model() -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="habits"),
                            LogisticRegression(featuresCol="habits", regParam=0.001, maxIter=50)])
