"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.stored import Workspace


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours (the larger ones, or the smaller ones and itself) to the least of all."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return linked.where("a <> b").distinct()


def components(edges: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """(node, component) of every node with a link; a component is named by its smallest node.

    ``edges`` has two columns ``a`` and ``b`` of one sortable type. Large and small stars alternate
    until nothing changes, which takes a number of passes logarithmic in the longest chain. Each
    pass groups by node with map-side minima, so a node with many links never gathers in one task.
    """
    forward = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before, step = workspace.store(forward, f"{name}-0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        current = workspace.store(_stars(_stars(current, larger=True), larger=False), f"{name}-{step}")
