"""Warehouse copies, snapshots and upserts on plain Parquet.

Without a transactional table format an upsert writes a complete new
snapshot; the snapshot being read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Characters that break line- or field-oriented downstream readers.
STRIPPED_CHARACTERS = "[\n\r\u0001]"


def strip_control(df: DataFrame) -> DataFrame:
    """Remove newline, carriage return and U+0001 from every string column."""
    return df.select(*[F.regexp_replace(F.col(f.name), STRIPPED_CHARACTERS, "").alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def latest_supplied(updates: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Per key and column, the value of the newest update that supplies it.

    For each column separately: among the key's rows where it is non-NULL,
    the one with the greatest ``order``; equal ``order`` goes to the greatest
    value.  One aggregation, so a key with many updates is combined map-side.
    """
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"),
                                                        F.col(c).alias("v")))).alias(c)
            for c in columns]
    latest = updates.groupBy(key).agg(*aggs)
    return latest.select(key, *[F.col(f"{c}.v").alias(c) for c in columns])


def upsert(target: DataFrame, updates: DataFrame, key: str, order: str) -> DataFrame:
    """Supplied fields overwrite, other fields and rows survive, new keys are inserted."""
    cols = [c for c in updates.columns if c not in (key, order) and c in target.columns]
    latest = latest_supplied(updates, key, order, cols)
    t = target.alias("t")
    u = latest.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full")
    out: list[Column] = [F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key)]
    for f in target.schema.fields:
        if f.name == key:
            continue
        if f.name in cols:
            out.append(F.coalesce(F.col(f"u.{f.name}"), F.col(f"t.{f.name}"))
                       .cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f"t.{f.name}").alias(f.name))
    return joined.select(*out)


def with_key_counts(df: DataFrame, key: str, name: str = "key_rows") -> DataFrame:
    """Add how many rows share each row's key.

    Counted by an aggregation (combined map-side) and joined back, rather
    than a window, so a key holding a large share of rows does not land in
    one task; AQE splits the skewed side of the join.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(name))
    return df.join(counts, key)


def hadoop_path(spark, path: str):
    """A path and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_stamp(spark, *paths: str) -> str:
    """A short text that changes when files at the paths are added, removed or rewritten."""
    seen = []
    for path in paths:
        p, fs = hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:10]


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the warehouse table at ``table_dir``.

    Versions are named so that text order is time order; the newest one is
    the table's current copy, so a rerun replaces the previous copy for every
    reader without deleting files that an earlier run wrote.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_dir}/copy-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def current_version(spark, table_dir: str) -> str | None:
    """Path of the newest complete version of a warehouse table, if any."""
    p, fs = hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith("copy-"))
    for name in reversed(names):
        done, _ = hadoop_path(spark, f"{table_dir}/{name}/_SUCCESS")
        if fs.exists(done):
            return f"{table_dir}/{name}"
    return None


def read_current(spark, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)
