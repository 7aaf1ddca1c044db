"""Streaming jobs run to completion over the web logs available now.

Progress and tables stay in the shared folder, so the next run continues where the last
one stopped.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.plans.common import DEFAULT_AS_OF, open_tables, rules_of
from tagweave.plans.profile_store import store_folder
from tagweave.plans.refresh_jobs import LAST_VISIT, MEMBERS_PER_BUCKET, VISIT_FREQUENCY
from tagweave.plans.web_jobs import PAGES_SEEN
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import files_stamp, hadoop_path
from tagweave.streaming.logs import ingest_stream, raw_log_stream, read_clean
from tagweave.streaming.visits import LiveProfile

WEB_LOGS_FILE = "web_logs.parquet"
REPORT_DAY = dt.date(2019, 8, 10)


def arriving_logs(t: Tables, files_per_batch: int | None = None) -> tuple[DataFrame, str]:
    """The web logs as a stream, and a name under which its progress is kept.

    Logs stored as a folder grow by new files.  A single file that is written anew is a new
    table, which begins from the start.
    """
    source, store = hadoop_path(t.spark, t.path("web_logs"))
    folder, pattern, name = t.path("web_logs"), "*.parquet", "logs"
    if not store.getFileStatus(source).isDirectory():
        folder, pattern, name = t.data_dir, WEB_LOGS_FILE, f"logs-{files_stamp(t.spark, t.path('web_logs'))}"
    return raw_log_stream(t.spark, folder, t.logs().schema, pattern, files_per_batch), name


def ingest(t: Tables, hourly: bool = False) -> str:
    """Take in log files that have arrived since the last run; the folder with the results."""
    stream, name = arriving_logs(t)
    base = f"{store_folder(t)}/streams/{name}{'-hourly' if hourly else ''}"
    ingest_stream(stream, f"{base}/clean", f"{base}/checkpoint", f"{base}/hourly" if hourly else None).awaitTermination()
    return base


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web logs as a stream into a clean, de-duplicated log table."""
    base = ingest(open_tables(spark, data_dir))
    return read_clean(spark, f"{base}/clean").select("id", "user_id", "session", "ts", "url", "agent")


def stream_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page views and distinct members per event-time hour."""
    base = ingest(open_tables(spark, data_dir), hourly=True)
    return spark.read.parquet(f"{base}/hourly").select("hour", "views", F.col("members").cast("bigint"))


def filter_time_range(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Page views of one day by event time, copies once, from that day's partition of the clean table."""
    base = ingest(open_tables(spark, data_dir))
    return read_clean(spark, f"{base}/clean", [day]).select("id", "ts")


def live_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 files_per_batch: int | None = None) -> DataFrame:
    """Bring the visit tags in the list profile up to date with the web logs that have arrived.

    New stored profiles, members or rules begin a new live profile, which reads the logs from
    the start.  ``as_of`` may move forward from run to run: tags that expire are renewed first.
    """
    t = open_tables(spark, data_dir)
    stream, name = arriving_logs(t, files_per_batch)
    folder = f"{store_folder(t)}/live/{name}-{files_stamp(spark, *map(t.path, ('user_tags', 'members', 'tag_catalog')))}"
    rules = rules_of(t, LAST_VISIT, VISIT_FREQUENCY, PAGES_SEEN)
    profile = LiveProfile(t, folder, rules, LAST_VISIT, VISIT_FREQUENCY, PAGES_SEEN, as_of,
                          buckets=max(1, math.ceil(t.members().count() / MEMBERS_PER_BUCKET)))
    profile.refresh()
    (stream.writeStream.foreachBatch(profile.take).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return profile.read()
