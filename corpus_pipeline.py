"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it has kept.  ``run`` stores every
stage's result in the shared folder, so a lost executor costs one stage at most.

A document without an id gets one from its text in the first stage.  Of several rows with
the same id, that stage keeps the least, if it accepts any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.llm.jobs import table, tokenizer_file
from tagweave.llm.langid import UNKNOWN, fit_profiles, predict_language
from tagweave.llm.lines import duplicate_lines, without_duplicates
from tagweave.llm.ngram_join import join_documents
from tagweave.llm.packing import pack
from tagweave.llm.quality import fit_references, rate_quality
from tagweave.plans.common import materialize

#: Text in any of the learned languages lies well above this likeness.
MIN_LANGUAGE_SCORE = 0.3
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(docs.columns)


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without an id one of at least ``2 ** 62``, the same for equal texts."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def one_per_id(docs: DataFrame) -> DataFrame:
    """Of the rows with the same id, the least by its columns in their order."""
    return docs.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter or unlike every language that the corpus names."""
    docs = with_ids(docs)
    found = predict_language(docs, fit_profiles(docs))
    return one_per_id(keep(docs, found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and oddly composed texts."""
    return keep(docs, rate_quality(docs, fit_references(docs)).filter("kept"))


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first copy of each line; documents without a line left go."""
    return without_duplicates(docs, duplicate_lines(docs)).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep(docs, join_documents(docs, SHINGLE_WORDS, SIMILAR_PERCENT).filter("component_id = id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the remaining documents' tokens in training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("duplicate lines", drop_duplicate_lines),
    ("similar documents", drop_similar_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
