"""Shared steps of the jobs: as-of date, rules, publishing assignments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators.rules import Rule, load_rules
from tagweave.plans.profile_store import publish
from tagweave.session import configure, new_output_path
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import hadoop_path

# The business date the jobs are run for; the day after the data ends.
DEFAULT_AS_OF = dt.date(2019, 9, 1)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


def rules_of(tables: Tables, *parents: int) -> dict[int, list[Rule]]:
    return load_rules(tables.catalog(), parents)


_open_work: ContextVar[list[str] | None] = ContextVar("open_work", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where several branches of one job consume the same shuffled result:
    the shuffle runs once, lineage is cut (a lost executor re-reads files
    instead of recomputing the shuffle), and each branch still gets column
    pruning from the Parquet reader.  Within :func:`work_tables` the table is
    removed at the end.
    """
    path, made = new_output_path(df.sparkSession, "work", name), _open_work.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are materialized within the block when it ends.

    Whatever is computed from them must have been written by then.
    """
    made: list[str] = []
    outer = _open_work.set(made)
    try:
        yield
    finally:
        _open_work.reset(outer)
        for path in made:
            folder, store = hadoop_path(spark, path)
            store.delete(folder, True)


def stored_result(name: str) -> Callable:
    """Decorate a function of a DataFrame: its result is stored, and its intermediate tables are removed."""
    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            path, outer = new_output_path(df.sparkSession, "work", name), _open_work.get()
            if outer is not None:
                outer.append(path)
            with work_tables(df.sparkSession):
                job(df, *args, **kwargs).write.parquet(path)
            return df.sparkSession.read.parquet(path)
        return run
    return decorate


def tag_and_publish(tables: Tables, tags: DataFrame, parent: int, as_of: dt.date) -> DataFrame:
    """Publish a single tag's ``(user_id, tag_id)`` rows; return them as written."""
    return publish(tables, tags.withColumn("parent_id", F.lit(parent)), [parent], as_of).select("user_id", "tag_id")
