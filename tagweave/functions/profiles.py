"""Reading the stored list profile: comma-joined tag ids per user."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tagweave.functions.times import whole_number


def tag_id_list(text: Column) -> Column:
    """Comma-joined ids to a distinct ``array<bigint>``.

    Pieces are trimmed; empty or non-numeric pieces are dropped and repeats
    collapse.  NULL text gives an empty list.
    """
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    numeric = F.filter(pieces, lambda x: x.rlike(r"^[0-9]+\z"))
    return F.array_distinct(F.array_compact(F.transform(numeric, lambda x: x.try_cast("bigint"))))


def profile_user(user_id: Column) -> Column:
    """The profile's user id read as a whole number (NULL when unreadable)."""
    return whole_number(user_id)
