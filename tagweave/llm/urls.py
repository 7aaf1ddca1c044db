"""URL filtering against dated lists: each capture is judged by the entries of its day.

A list is a log of entries, each of which adds a domain from a time on or removes it.
Consecutive entries of a list and domain give validity intervals that do not overlap, so
a capture meets at most one interval per list and domain.  Captures are compared by host
and by every parent domain, through an equality join on the domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and final dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.rtrim(F.trim(found), F.lit("."))
    return F.when(host != "", host)


def parents_of(host: Column) -> Column:
    """The host itself and each domain above it, the top-level domain included."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` in which a list holds a domain.

    ``entries`` has ``list_name``, ``domain``, ``since`` and ``listed`` (false removes).  Of
    entries with the same time a removal wins; entries without a domain or time do not count.
    """
    steps = entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "since", "listed")
    steps = steps.filter("domain is not null and since is not null").groupBy("list_name", "domain", "since").agg(
        F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("since")
    return steps.withColumn("valid_to", F.lead("since").over(order)).filter("listed").select(
        "list_name", "domain", F.col("since").alias("valid_from"), "valid_to")


def judge_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
               time_col: str = "fetched") -> DataFrame:
    """``(id, host, fetched, blocked, list_name, domain, valid_from)`` of each capture.

    The last three name the entry with the longest matching domain (then the first list by
    name) and are null if none was active.  URLs without a host and captures without a time
    are not blocked.  Repeated rows stay.  Hosts and times recur, so each distinct pair is
    judged once and the verdict is joined back.
    """
    rows = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                           F.col(time_col).alias("fetched"))
    visits = rows.filter("host is not null and fetched is not null").select("host", "fetched").distinct()
    asked = visits.select("host", "fetched", F.explode(parents_of(F.col("host"))).alias("domain"))
    active = asked.join(validity(entries), "domain").filter(
        "valid_from <= fetched and (valid_to is null or fetched < valid_to)")
    best = active.groupBy("host", "fetched").agg(F.min(F.struct(
        (-F.length("domain")).alias("order"), "list_name", "domain", "valid_from")).alias("entry"))
    return rows.join(best, ["host", "fetched"], "left").select(
        "id", "host", "fetched", F.col("entry").isNotNull().alias("blocked"), "entry.list_name", "entry.domain",
        "entry.valid_from")
