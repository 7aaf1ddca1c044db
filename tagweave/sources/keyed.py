"""Keyed-table layouts for bulk loading into a key-value store.

A keyed table is a sorted run of sparse cells ``(row_key, family,
qualifier, value)``.  Files are written range-partitioned by row key and
sorted within each file, so the files concatenated in name order are
globally sorted, which is what a bulk loader needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    """Cell text of a typed value: decimals keep their scale, dates are ISO."""
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def rows_to_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """One cell per non-NULL value of every column but the key; NULL keys dropped."""
    fields = [f for f in df.schema.fields if f.name != key]
    cells = F.array(*[F.struct(F.lit(f.name).alias("qualifier"),
                               as_text(F.col(f.name), f.dataType).alias("value"))
                      for f in fields])
    return (df.filter(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("row_key"), F.inline(cells))
            .filter(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def write_sorted(cells: DataFrame, path: str) -> None:
    """Write cells globally ordered by ``row_key`` text, then qualifier; repeated cells once.

    Spark chooses the number of files by the size of the data.  Equal keys meet in one
    range, so repeats go without another shuffle.
    """
    (cells.repartitionByRange("row_key", "qualifier")
     .dropDuplicates(["row_key", "qualifier"])
     .sortWithinPartitions("row_key", "qualifier")
     .write.parquet(path))
