"""Session settings every job relies on, and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# All epoch and text times in the source tables are UTC.
SESSION_TIME_ZONE = "UTC"


def build_session(master: str | None = None, app_name: str = "tagweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, AQE)."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Snapshots, models and exports are written below it, so every executor and
    a restarted driver can see them.  The setting is read from the session;
    it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an HDFS or object-store path)")
    return path.rstrip("/")


def new_output_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path below the shared folder for one run's output."""
    leaf = "-".join(parts[-1:]) if parts else "out"
    prefix = "/".join(["tagweave", *parts[:-1]]) if parts else "tagweave"
    return f"{shared_dir(spark)}/{prefix}/{leaf}-{uuid.uuid4().hex[:12]}"
