"""Delimited text: parsing raw log dumps and exporting tab-separated lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Field order of a raw web-log line.
LOG_FIELDS = ("id", "log_id", "remote_ip", "site_global_ticket", "site_global_session",
              "global_user_id", "cookie_text", "user_agent", "ref_url", "loc_url", "log_time")


def split_fields(line: Column, n: int, sep: str = "\t") -> Column:
    """At most ``n`` fields; separators after the (n-1)-th stay in the last field."""
    return F.split(line, sep, n)


def is_short(line: Column, n: int, sep: str = "\t") -> Column:
    """Whether a line has fewer than ``n`` fields; a NULL line is empty."""
    return F.size(split_fields(F.coalesce(line, F.lit("")), n, sep)) < n


def parse_delimited(lines: DataFrame, fields: Sequence[str], sep: str = "\t",
                    column: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(parsed, short)``: lines with all fields as text columns, and short lines.

    Empty fields become NULL; other text is kept exactly.
    """
    n = len(fields)
    parts = lines.select(split_fields(F.coalesce(F.col(column), F.lit("")), n, sep).alias("f"),
                         F.col(column).alias("_line"))
    ok = F.size("f") == n
    parsed = parts.filter(ok).select(
        "_line", *[F.when(F.col("f")[i] != "", F.col("f")[i]).alias(name)
                   for i, name in enumerate(fields)])
    short = parts.filter(~ok).select(F.col("_line").alias(column))
    return parsed, short


def parse_log_lines(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed log rows keyed by numeric id, one per id, and the short lines.

    Lines whose first field is not a whole number are dropped; when different
    lines share an id, the line greatest in text order wins.
    """
    parsed, short = parse_delimited(dump, LOG_FIELDS)
    keyed = parsed.filter(F.col("id").rlike(r"^[0-9]+\z")).withColumn(
        "id", F.col("id").try_cast("bigint")).filter(F.col("id").isNotNull())
    best = keyed.groupBy("id").agg(F.max(F.struct("_line", *LOG_FIELDS[1:])).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in LOG_FIELDS[1:]]), short


def tab_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """Columns joined by one tab; NULL becomes an empty field, text unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], T.DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws("\t", *parts)
