"""Loading, copying, syncing and exporting jobs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tagweave.functions.profiles import profile_user
from tagweave.operators.filters import key_range
from tagweave.plans.common import materialize, open_tables
from tagweave.session import new_output_path, shared_dir
from tagweave.sources.catalog_scan import scan_tag_sources
from tagweave.sources.delimited import LOG_FIELDS, is_short, parse_log_lines, tab_line
from tagweave.sources.keyed import rows_to_cells, write_sorted
from tagweave.sources.tables import SOURCE_TABLES, Tables
from tagweave.sources.warehouse import strip_control, with_key_counts, write_version

log = logging.getLogger(__name__)

PURCHASE_CYCLE = 20
SHOPPING_GENDER = 28
CELL_FAMILY = "detail"


def scan_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase-cycle tag's input, read as its catalog rule declares."""
    t = open_tables(spark, data_dir)
    return scan_tag_sources(t, PURCHASE_CYCLE)[0]


def scan_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both inputs of the shopping-gender tag in declared order, as JSON records."""
    t = open_tables(spark, data_dir)
    parts = [df.select(F.lit(i + 1).alias("pos"), F.to_json(F.struct(*df.columns)).alias("record"))
             for i, df in enumerate(scan_tag_sources(t, SHOPPING_GENDER))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_keyed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members as sparse keyed cells, written sorted for a bulk load."""
    t = open_tables(spark, data_dir)
    path = new_output_path(spark, "cells", "members")
    write_sorted(rows_to_cells(t.members(), "id", CELL_FAMILY), path)
    return spark.read.parquet(path)


def bulk_load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log dump into typed rows; write them as sorted keyed cells."""
    t = open_tables(spark, data_dir)
    seen = Observation()
    dump = t.read("log_dump").observe(seen, F.count_if(is_short(F.col("line"), len(LOG_FIELDS))).alias("short"))
    rows = materialize(parse_log_lines(dump)[0], "log_lines")
    log.info("bulk load dropped %d short lines", seen.get["short"])
    write_sorted(rows_to_cells(rows, "id", CELL_FAMILY), new_output_path(spark, "cells", "web_logs"))
    return rows


def warehouse_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/tagweave/warehouse/{name}"


def copy_sources(t: Tables) -> dict[str, str]:
    """Copy the source tables to the warehouse; the path of each copy, which no later copy changes."""
    return {name: write_version(strip_control(t.read(name)), warehouse_folder(t.spark, name)) for name in SOURCE_TABLES}


def import_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four source tables to warehouse tables without control characters."""
    counts = [spark.read.parquet(path).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, path in copy_sources(open_tables(spark, data_dir)).items()]
    return reduce(DataFrame.unionByName, counts)


def load_copies(spark: SparkSession, copies: dict[str, str]) -> DataFrame:
    """Write the warehouse copies at the given paths as sorted cells, the id column included.

    The paths name one copy of each table for the whole job, so a copy that is written
    meanwhile does not mix in.
    """
    base = new_output_path(spark, "cells", "warehouse")
    for name, path in copies.items():
        rows = spark.read.parquet(path)
        write_sorted(rows_to_cells(rows.withColumn("_key", F.col("id")), "_key", CELL_FAMILY), f"{base}/table={name}")
    return spark.read.parquet(base).select("table", "row_key", "qualifier", "value")


def warehouse_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source tables to the warehouse and turn these copies into cells for a bulk load."""
    return load_copies(spark, copy_sources(open_tables(spark, data_dir)))


def member_update_checks(updates: DataFrame) -> DataFrame:
    """``(id, modified, ok, reason)`` for each distinct uploaded member row."""
    rows = with_key_counts(updates.dropDuplicates(), "id")
    reason = (F.when(F.col("key_rows") > 1, F.lit("duplicate_key"))
              .when(F.col("email").isNotNull() & ~F.col("email").rlike(r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"),
                    F.lit("bad_email"))
              .when(F.col("mobile").isNotNull() & ~F.col("mobile").rlike(r"^1[0-9]{10}\z"),
                    F.lit("bad_mobile"))
              .when(F.col("gender").isNotNull() & ~F.col("gender").isin(0, 1, 2), F.lit("bad_gender"))
              .when((F.col("birthday") > F.lit("2019-09-01").cast("date"))
                    | (F.col("birthday") < F.lit("1900-01-02").cast("date")), F.lit("bad_birthday")))
    return rows.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def import_validated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an uploaded member batch; write good rows and rejects separately."""
    t = open_tables(spark, data_dir)
    checked = member_update_checks(t.read("member_updates"))
    base = new_output_path(spark, "imports", "members")
    checked.write.partitionBy("ok").parquet(base)
    out = spark.read.parquet(base)
    dupes = out.filter(F.col("reason") == "duplicate_key").select("id").distinct().count()
    log.info("member import: %d ids with duplicate rows", dupes)
    return out.select("id", "modified", F.col("ok").cast("boolean").alias("ok"), "reason")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop profile rows whose user is not a registered member; write a new snapshot."""
    t = open_tables(spark, data_dir)
    members = t.members().select(F.col("id").alias("_uid"))
    p = t.profiles()
    kept = p.join(members, profile_user(p["user_id"]) == F.col("_uid"), "left_semi")
    path = new_output_path(spark, "profiles", "members-only")
    kept.write.parquet(path)
    return spark.read.parquet(path)


def lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the members with pending updates."""
    t = open_tables(spark, data_dir)
    keys = (t.read("member_updates").select(F.concat(F.lit("u_"), F.col("id").cast("string"))
                                             .alias("row_key")).distinct())
    return t.profiles().join(keys, "row_key", "left_semi")


def filter_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows with row keys in ['u_1', 'u_2')."""
    return key_range(open_tables(spark, data_dir).profiles(), "row_key", "u_1", "u_2")


EXPORT_COLUMNS = ("id", "username", "gender", "birthday", "house_value")


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members as tab-separated text lines, written as text files."""
    m = open_tables(spark, data_dir).members()
    lines = m.select(tab_line(m, EXPORT_COLUMNS).alias("line"))
    path = new_output_path(spark, "exports", "members")
    lines.write.text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))
