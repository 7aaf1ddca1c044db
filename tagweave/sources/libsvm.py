"""LIBSVM text: labelled sparse feature vectors for model training."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F


def libsvm_lines(df: DataFrame, label: str, values: str) -> DataFrame:
    """``label i:v ...`` lines (1-based indices, zeros omitted) from an array column."""
    x = F.col(values).cast("array<double>")
    pairs = F.filter(F.transform(x, lambda v, i: F.when(v != 0, F.concat(
        (i + 1).cast("string"), F.lit(":"), v.cast("string")))), lambda s: s.isNotNull())
    return df.filter(x.isNotNull() & F.col(label).isNotNull()).select(F.concat_ws(
        " ", F.col(label).cast("double").cast("string"), F.array_join(pairs, " ")).alias("value"))


def write_libsvm(df: DataFrame, label: str, values: str, path: str) -> None:
    libsvm_lines(df, label, values).write.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``(label, features)`` with features as a dense ``array<double>``."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    df = reader.load(path)
    return df.select("label", vector_to_array(F.col("features")).alias("features"))
