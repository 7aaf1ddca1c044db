"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagweave.plans.common import materialize, stored_result


@stored_result("components")
def components(edges: DataFrame, name: str) -> DataFrame:
    """``(node, root)`` of every node of ``edges`` (columns ``a`` and ``b``, both bigint).

    Each round merges every node into its least neighbour and keeps the edges between what
    is left, so the graph shrinks by a constant factor when node values are random, as
    hashes are.  Each round is stored in the shared folder.  Nodes that are not on any edge
    are not listed.
    """
    edges = materialize(edges.filter("a <> b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct(), name)
    roots = None
    while True:
        step = materialize(edges.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("from"), F.least("a", "least").alias("to")), name)
        if roots is None:
            roots = step.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(step, F.col("root") == F.col("from"), "left").select(
                "node", F.coalesce("to", "root").alias("root"))
        ends = step.select(F.col("from").alias("b"), F.col("to").alias("to_b"))
        edges = materialize(edges.join(step.withColumnRenamed("from", "a"), "a").join(ends, "b").filter(
            "to <> to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), name)
        roots = materialize(roots, name)
        if edges.isEmpty():
            return roots
