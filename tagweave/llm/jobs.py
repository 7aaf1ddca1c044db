"""Corpus jobs over the tables ``documents`` and ``pages`` of a data folder.

Each job is a function of ``(spark, data_dir)``.  Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.llm.bpe import encode_texts
from tagweave.llm.infill import choose_cuts, fill_in_middle, frame_texts, text_digests
from tagweave.llm.langid import fit_profiles, predict_language
from tagweave.llm.licenses import license_labels, scan_licenses
from tagweave.llm.lines import duplicate_lines
from tagweave.llm.ngram_join import join_documents
from tagweave.llm.packing import pack
from tagweave.llm.ppm import score_texts
from tagweave.llm.quality import fit_references, rate_quality
from tagweave.llm.warc import read_archives, write_archives
from tagweave.session import new_output_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every text, as digests of the ids and of the decoded bytes."""
    coded = encode_texts(table(spark, data_dir, "documents"),
                         tokenizer_file("byte_bpe_multi_50k.tiktoken"), digest=True)
    return coded.select(F.col("id").alias("doc_id"), "n_tokens",
                        F.lower(F.hex("ids")).alias("ids_sha256"),
                        F.lower(F.hex("decoded")).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of at most 2048 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and describe each record read back."""
    folder = new_output_path(spark, "archives", "pages")
    manifest = folder + "-manifest"
    write_archives(table(spark, data_dir, "pages"), folder).write.parquet(manifest)
    return read_archives(spark.read.parquet(manifest), folder, payload=False).drop("payload").withColumnRenamed("id", "page_id")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, against references from all documents."""
    docs = table(spark, data_dir, "documents")
    return rate_quality(docs, fit_references(docs)).withColumnRenamed("id", "doc_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; profiles come from three of four documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_language(docs, fit_profiles(docs.filter(~held_out)))
    return found.select(F.col("id").alias("doc_id"), F.crc32(F.col("id").cast("string")) % 4 == 2, "lang_pred",
                        "score").toDF("doc_id", "held_out", "lang_pred", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; six of seven documents are learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are similar by 85 per cent."""
    return join_documents(table(spark, data_dir, "documents"), 4, 85).withColumnRenamed("id", "doc_id")


def find_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document of which an earlier equal or near copy exists, and where."""
    return duplicate_lines(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id").withColumn(
        "n_duplicates", F.size("duplicates"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text rearranged for fill-in-the-middle training, and rebuilt, as digests of both."""
    framed = frame_texts(table(spark, data_dir, "documents"))
    return text_digests(fill_in_middle(choose_cuts(framed))).withColumnRenamed("id", "doc_id")


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and near notices in every document, with the places of all of them."""
    return license_labels(scan_licenses(table(spark, data_dir, "documents"))).withColumnRenamed("id", "doc_id")
