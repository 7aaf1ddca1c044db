"""DuckDB statements that state, independently of Spark, what a query returns.

Each ``<query>.sql`` file runs over views named like the source tables.
Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every statement shipped in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
