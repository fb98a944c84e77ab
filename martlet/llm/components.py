"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is its smallest node. Each pass hooks every remaining vertex
    onto its smallest neighbour, follows the hooks to their ends and contracts
    the edges, so the edges shrink quickly and a hot vertex only ever meets a
    pre-aggregated minimum. Both sides of each join are stored first, which
    lets adaptive execution split a hot key.
    """
    edges = cut_lineage(_ordered(edges))
    labels = cut_lineage(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    )
    while not edges.isEmpty():
        # Every vertex that has a smaller neighbour hooks onto the smallest.
        hooks = cut_lineage(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        while True:
            up = hooks.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            jumped = hooks.join(up, "root", "left").select("node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved"))
            jumped = cut_lineage(jumped)
            moved = not jumped.where("moved").isEmpty()
            hooks = jumped.drop("moved")
            if not moved:
                break
        labels = cut_lineage(_relabel(labels, hooks, "component"))
        edges = cut_lineage(_ordered(_relabel(_relabel(edges, hooks, "a"), hooks, "b")))
    return labels


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the smaller one as ``a``."""
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    new = hooks.select(F.col("node").alias(column), F.col("root").alias("__root"))
    return df.join(new, column, "left").withColumn(column, F.coalesce("__root", column)).drop("__root").select(df.columns)
