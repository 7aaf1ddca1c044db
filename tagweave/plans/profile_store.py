"""Published tags: what jobs have assigned since the list profiles were stored.

Each job writes its assignments to a new folder, one partition per level-4 tag, and then
notes which tags they replace.  The current profile is the one that the last nightly refresh
kept, or else ``user_tags``, with the values of those tags exchanged for the newest
assignments.  So a job writes its own tags only, jobs do not undo each other's, and a run
that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from tagweave.operators.profile import BASIC_TAG, merge_profile, to_list_profile
from tagweave.session import shared_dir
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import current_version, files_stamp, hadoop_path, write_version

ASSIGNMENTS = "user_id bigint, tag_type int, tag_id bigint, as_of date, parent_id bigint"
REPLACED = "parent_id bigint, as_of date, run string"


def store_folder(tables: Tables) -> str:
    """Folder of the tags published for the members of one data folder."""
    source = hashlib.sha1(tables.data_dir.encode()).hexdigest()[:10]
    return f"{shared_dir(tables.spark)}/tagweave/published/{source}"


def publish(tables: Tables, assignments: DataFrame, parents: Iterable[int], as_of: dt.date) -> DataFrame:
    """Make ``(user_id, parent_id, tag_id)`` rows the current values of the tags ``parents``.

    Returns the rows as written, with ``tag_type`` and ``as_of``.
    """
    spark, folder = tables.spark, store_folder(tables)
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    parents = sorted({int(p) for p in parents})
    rows = assignments.select(F.col("user_id").cast("bigint"), F.lit(BASIC_TAG).alias("tag_type"),
                              F.col("tag_id").cast("bigint"), F.lit(as_of).alias("as_of"),
                              F.col("parent_id").cast("bigint"))
    if len(parents) > 1:  # few files per tag; large tags are still written by many tasks
        rows = rows.hint("rebalance", "parent_id")
    rows.write.partitionBy("parent_id").parquet(f"{folder}/assignments/{run}")
    (spark.createDataFrame([(p, as_of) for p in parents], "parent_id bigint, as_of date")
     .coalesce(1).write.parquet(f"{folder}/replaced/run={run}"))
    return spark.read.schema(ASSIGNMENTS).parquet(f"{folder}/assignments/{run}")


def newest_runs(tables: Tables) -> dict[str, list[int]]:
    """The tags whose current values each run holds: the latest date wins, then the latest run."""
    folder = f"{store_folder(tables)}/replaced"
    path, fs = hadoop_path(tables.spark, folder)
    runs = defaultdict(list)
    if fs.exists(path):
        newest = tables.spark.read.schema(REPLACED).parquet(folder).groupBy("parent_id").agg(
            F.max(F.struct("as_of", "run")).alias("last"))
        for row in newest.collect():  # one row per tag of the catalog
            runs[row["last"]["run"]].append(row["parent_id"])
    return dict(runs)


def kept_folder(tables: Tables) -> str:
    return f"{store_folder(tables)}/profile-{files_stamp(tables.spark, tables.path('user_tags'))}"


def keep_profile(tables: Tables, profile: DataFrame) -> DataFrame:
    """Store a whole list profile, from which later jobs and refreshes continue."""
    return tables.spark.read.parquet(write_version(profile, kept_folder(tables)))


def kept_profile(tables: Tables) -> DataFrame:
    """The profile kept last, or ``user_tags`` if there is none since its files were written."""
    newest = current_version(tables.spark, kept_folder(tables))
    return tables.spark.read.parquet(newest) if newest else tables.profiles()


def current_profile(tables: Tables) -> DataFrame:
    """The list profile ``(row_key, user_id, tag_ids)`` including all published tags."""
    runs = newest_runs(tables)
    if not runs:
        return kept_profile(tables)
    fresh = None
    for run, parents in runs.items():
        part = tables.spark.read.schema(ASSIGNMENTS).parquet(
            f"{store_folder(tables)}/assignments/{run}").filter(F.col("parent_id").isin(parents))
        fresh = part if fresh is None else fresh.unionByName(part)
    replaced = [p for parents in runs.values() for p in parents]
    return to_list_profile(merge_profile(kept_profile(tables), fresh, tables.catalog(), replaced))
