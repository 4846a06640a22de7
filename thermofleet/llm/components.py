"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thermofleet.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``head``, the smallest node it is connected with, for every linked node.

    ``links`` has two columns of one type. Each round hangs the larger neighbours of every
    node, then its smaller ones, on the smallest of them, until all hang on their heads; the
    number of rounds grows with the logarithm of a group's size, and there are none if all do
    from the start. A node with very many links only takes part in minima and joins, which
    Spark splits. Nodes without a link, and links with a null end, are left out.
    """
    a, b = links.columns
    edges = materialize(links.where(f"`{a}` != `{b}`").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("head")).distinct())
    while not _all_on_heads(edges):
        both = _both_ways(edges)
        lowest = both.groupBy("node").agg(F.min("head").alias("low")).withColumn("low", F.least("node", "low"))
        # Links from a head to its members stay: "head > node" turns each of them round once.
        large = (both.join(lowest, "node").where("head > node and head != low")
                 .select(F.col("head").alias("node"), F.col("low").alias("head")))
        lowest = large.groupBy("node").agg(F.min("head").alias("low"))
        ends = F.array_distinct(F.array("node", "head"))
        edges = materialize(large.join(lowest, "node").select(F.explode(ends).alias("node"), F.col("low").alias("head"))
                            .where("node != head").distinct())
    return edges


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each link from either end, in one pass over ``edges``."""
    back = F.struct(F.col("head").alias("node"), F.col("node").alias("head"))
    return edges.select(F.inline(F.array(F.struct("node", "head"), back)))


def _all_on_heads(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other, so that each group is a head with its members."""
    ends = _both_ways(edges).groupBy("node").agg(F.min("head").alias("low"), F.count("*").alias("n"))
    return not ends.where("low < node and n > 1").agg(F.count("*")).first()[0]
