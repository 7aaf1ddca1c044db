"""Access to the shop's source tables stored as Parquet, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the shop and the catalog tables that drive the tag jobs.
SOURCE_TABLES = ("members", "shop_orders", "order_goods", "web_logs")
CATALOG_TABLES = ("tag_catalog", "job_registry", "merge_tags", "merge_members")
OTHER_TABLES = ("log_dump", "user_tags", "member_updates")


class Tables:
    """Reads ``<data_dir>/<name>.parquet`` lazily.

    Column selection is left to the callers' ``select`` so Catalyst prunes
    the Parquet read schema and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def members(self) -> DataFrame:
        return self.read("members")

    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    def lines(self) -> DataFrame:
        return self.read("order_goods")

    def logs(self) -> DataFrame:
        return self.read("web_logs")

    def catalog(self) -> DataFrame:
        return self.read("tag_catalog")

    def profiles(self) -> DataFrame:
        return self.read("user_tags")
