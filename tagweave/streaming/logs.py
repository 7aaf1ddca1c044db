"""Continuous web-log ingestion and hourly view counts.

Both jobs are ``foreachBatch`` sinks over a checkpointed stream, which makes them
restartable without loss or repetition:

* the clean log table is kept in one partition per day of event time.  A batch appends the
  rows whose ids its days do not hold yet, so a replayed batch or a re-sent copy (which has
  the time of its original) adds nothing, and late rows are accepted with no cut-off;
* the hourly table is recomputed, exactly, only for the hours a batch touches, and those
  hour partitions are replaced.

A batch reads only the days it touches, so its work does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tagweave.functions.times import parse_log_time, whole_number
from tagweave.sources.warehouse import hadoop_path

CLEAN = ("id bigint, user_id bigint, session string, ts timestamp_ntz, url string, agent string, member_text string, "
         "hour timestamp_ntz, day date")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Typed log rows, one per id within the batch; rows without a readable time have no day."""
    member = F.trim(F.col("global_user_id"))
    ts = parse_log_time(F.col("log_time"))
    return (raw.select(
        "id",
        whole_number(F.col("global_user_id")).alias("user_id"),
        F.col("site_global_session").alias("session"),
        ts.alias("ts"),
        F.col("loc_url").alias("url"),
        F.col("user_agent").alias("agent"),
        F.when(member != "", member).alias("member_text"),
        F.date_trunc("hour", ts.cast("timestamp")).cast("timestamp_ntz").alias("hour"),
        F.to_date(ts).alias("day"))
        .dropDuplicates(["id"]))


def on_days(days: Iterable) -> Column:
    """Rows of the given days; ``None`` stands for rows without a readable time."""
    known = [day for day in days if day is not None]
    found = F.col("day").isin(known)
    return found | F.col("day").isNull() if None in days else found


def read_clean(spark: SparkSession, table: str, days: Iterable | None = None) -> DataFrame:
    """The clean log table, or only the partitions of some days; without any batch yet it is empty."""
    path, store = hadoop_path(spark, table)
    rows = spark.read.schema(CLEAN).parquet(table) if store.exists(path) else spark.createDataFrame([], CLEAN)
    return rows if days is None else rows.filter(on_days(days))


def append_new(rows: DataFrame, table: str, days: Iterable) -> None:
    """Append those of the clean ``rows``, which are of ``days``, whose ids ``table`` does not hold yet."""
    rows = rows.join(read_clean(rows.sparkSession, table, days).select("id"), "id", "left_anti")
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)


def hourly_counts(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count("*").alias("views"),
                                 F.count_distinct("member_text").alias("members")))


def ingest_stream(raw_stream: DataFrame, table: str, checkpoint: str,
                  hourly_table: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion; with ``hourly_table`` also maintain hourly counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, clean_rows(batch).persist()
        try:
            days = [r.day for r in rows.select("day").distinct().collect()]
            if not days:
                return
            append_new(rows, table, days)
            if hourly_table is None:
                return
            # Recounting an hour that a copy fell into is harmless.
            hours = rows.select("hour").filter(F.col("hour").isNotNull()).distinct()
            touched = read_clean(spark, table, days).join(hours, "hour", "left_semi")
            (hourly_counts(touched).withColumn("hour_key", F.date_format("hour", "yyyyMMddHH"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour_key").parquet(hourly_table))
        finally:
            rows.unpersist()

    writer = raw_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raw_log_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*",
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
