"""Masking of personal identifiers and names before display or export."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

KEEP = 3  # characters kept visible at each end of a long identifier


def mask_identifier(c: Column) -> Column:
    """Keep the first and last three characters, star the rest; short values unchanged.

    NULL gives ''.  Lengths count characters, nothing is trimmed.
    """
    n = F.length(c)
    masked = F.concat(F.substring(c, 1, KEEP), F.repeat(F.lit("*"), n - 2 * KEEP),
                      F.substring(c, -KEEP, KEEP))
    return F.when(c.isNull(), F.lit("")).when(n <= 2 * KEEP, c).otherwise(masked)


def mask_name(c: Column) -> Column:
    """First character followed by '**'; NULL gives ''."""
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.substring(c, 1, 1), F.lit("**")))
