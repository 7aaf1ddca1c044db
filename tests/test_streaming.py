"""Streaming ingestion: late rows, re-sent copies and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tagweave.sources.tables import Tables
from tagweave.plans import stream_jobs
from tagweave.streaming.logs import hourly_counts, ingest_stream, raw_log_stream, read_clean


def _write_chunks(df, folder, n):
    ordered = df.orderBy("id").collect()
    size = len(ordered) // n + 1
    for i in range(n):
        part = ordered[i * size:(i + 1) * size]
        if part:
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode(
                "append").parquet(folder)


def test_ingest_and_hourly_counts_survive_restart(spark, odd, scratch):
    logs = Tables(spark, odd).logs()
    src = f"{scratch}/incoming"
    _write_chunks(logs, src, 3)
    table, hourly, ckpt = f"{scratch}/clean", f"{scratch}/hourly", f"{scratch}/ckpt"

    q = ingest_stream(raw_log_stream(spark, src, logs.schema, "*.parquet", files_per_batch=1),
                      table, ckpt, hourly)
    q.awaitTermination()
    # Re-send a copy of the whole input as a late file, then restart the same query.
    logs.coalesce(1).write.mode("append").parquet(src)
    q = ingest_stream(raw_log_stream(spark, src, logs.schema, "*.parquet", files_per_batch=2),
                      table, ckpt, hourly)
    q.awaitTermination()

    clean = spark.read.parquet(table)
    assert clean.count() == logs.select("id").distinct().count()
    assert clean.select("id").distinct().count() == clean.count()
    want = {r.hour: (r.views, r.members) for r in hourly_counts(clean).collect()}
    got = {r.hour: (r.views, r.members) for r in spark.read.parquet(hourly).collect()}
    assert got == want
    assert sum(v for v, _ in got.values()) == clean.filter(F.col("ts").isNotNull()).count()


def test_jobs_continue_and_read_only_the_days_they_need(spark, odd, scratch):
    logs, shop = Tables(spark, odd).logs(), f"{scratch}/shop"
    day = F.col("log_time").startswith("2019-08-10")
    logs.filter(~day).coalesce(1).write.parquet(f"{shop}/web_logs.parquet")
    first = stream_jobs.stream_log_ingest(spark, shop)
    assert first.count() == logs.filter(~day).select("id").distinct().count()
    table = Path(stream_jobs.ingest(Tables(spark, shop)).removeprefix("file:")) / "clean"
    # Whatever reads another day fails from here on.
    for file in table.glob("day=2019-08-2*/*.parquet"):
        file.write_bytes(b"not a table")
    logs.filter(day).coalesce(1).write.mode("append").parquet(f"{shop}/web_logs.parquet")
    found = stream_jobs.filter_time_range(spark, shop, dt.date(2019, 8, 10))
    assert found.count() == found.select("id").distinct().count() >= logs.filter(day).select("id").distinct().count() > 0
    files = sorted(table.rglob("*.parquet"))
    assert {r.id for r in stream_jobs.filter_time_range(spark, shop).collect()} == {r.id for r in found.collect()}
    assert sorted(table.rglob("*.parquet")) == files and read_clean(spark, str(table), [None]).count() >= 0


def test_hourly_counts_continue(spark, odd):
    first = {tuple(r) for r in stream_jobs.stream_hourly_views(spark, odd).collect()}
    assert first and {tuple(r) for r in stream_jobs.stream_hourly_views(spark, odd).collect()} == first
