"""Tables that last from run to run and are kept in parts: hash buckets, tags or days.

A run writes the parts that it changes to a folder of its own, and then a short list that
names the run which holds each part.  The newest list is the table.  So a run rewrites only
what it changes, readers of an earlier list go on undisturbed, and a run that stops
half-way changes nothing.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagweave.sources.warehouse import current_version, write_version


class PartTable:
    """A table at ``folder`` with the columns of ``schema``, in parts by the column ``part``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, part: str):
        self.spark, self.folder, self.part = spark, folder, part
        self.schema = StructType([f for f in schema if f.name != part] + [schema[part]])

    def held(self) -> dict:
        """The run that holds each part, also of parts without rows."""
        newest = current_version(self.spark, f"{self.folder}/lists")
        return {} if newest is None else {r[0]: r[1] for r in self.spark.read.parquet(newest).collect()}

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        """Make ``rows`` all that the given parts hold; rows of other parts are an error of the caller."""
        run, held = uuid.uuid4().hex, self.held()
        (rows.select(*self.schema.names).hint("rebalance", self.part)
         .write.partitionBy(self.part).parquet(f"{self.folder}/runs/{run}"))
        held |= dict.fromkeys(parts, run)
        fields = StructType([self.schema[self.part], StructField("run", StringType())])
        write_version(self.spark.createDataFrame([*held.items()], fields).coalesce(1), f"{self.folder}/lists")

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """The rows of all parts, or of the given ones; no other files are read."""
        held, runs = self.held(), defaultdict(list)
        for part in held if parts is None else parts:
            if part in held:
                runs[held[part]].append(part)
        out = self.spark.createDataFrame([], self.schema)
        for run, wanted in runs.items():
            out = out.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.folder}/runs/{run}").filter(
                F.col(self.part).isin(wanted)))
        return out
