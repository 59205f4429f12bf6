"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.runtime import checkpoint_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` holds pairs of nodes ``a`` and ``b``; the result has one row
    (``node``, ``component``) for each node that occurs in a link.  Alternates
    large-star and small-star steps, which rewire every node towards its smallest
    neighbour, until each component is a star around its smallest node.  A step
    moves each link a bounded number of times and joins on node ids, so a hub's
    links can be split over tasks.
    """
    checkpoint_dir(spark)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(edges):
        # Every larger neighbour of a node is linked to the node's smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # A node and its smaller neighbours are linked to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = least.select("a", F.col("least").alias("b")).union(moved).distinct().checkpoint()
    root = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(root)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.where("up > 1 OR (up = 1 AND least = 0)").isEmpty()
