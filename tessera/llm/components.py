"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest node it knows. All steps are joins and minima, so neither a
    component nor a busy node is ever gathered in one task. Links with a null
    end and links of a node to itself are left out.
    """
    edges = store(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "component-edges",
    )
    seen = _checksum(edges)
    while seen[0]:
        edges = store(_small_star(_large_star(edges)), "component-edges")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour."""
    both = edges.union(edges.select("component", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    larger = both.filter(F.col("component") > F.col("node"))
    return larger.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node's smaller neighbours, and the node itself, on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    smaller = edges.join(least, "node").filter(F.col("component") != F.col("least"))
    return (
        smaller.select(F.col("component").alias("node"), F.col("least").alias("component"))
        .unionByName(least.withColumnRenamed("least", "component"))
        .distinct()
    )


def _checksum(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
    return row[0], row[1]
