"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import staged


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of the links (a, b); root is the smallest node it can reach.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. The
    graph gets there in a few passes, and no node's neighbours are ever
    gathered in one place. Each pass is written to the checkpoint folder.
    Links to oneself and repeated links are harmless; null ends are ignored.
    """
    edges = staged(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_to_smallest(both).where("a > b").distinct()
        edges = staged(_point_to_smallest(edges, keep_node=True).where("a > b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("b").alias("root")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every link leads from a node with no other link to the centre of its component."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    both = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return both.where("up > 1 or up > 0 and down > 0").isEmpty()


def _point_to_smallest(edges: DataFrame, keep_node: bool = False) -> DataFrame:
    """Replace each link (a, b) by one from b to the smallest of a's neighbours and a itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("least").alias("b"))) if keep_node else moved
