"""Connected components of an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricguard.llm.common import prepare


def _edges(df: DataFrame) -> DataFrame:
    """Distinct edges from a larger node to a smaller one."""
    return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) of all nodes of
    ``edges`` (long columns ``a`` and ``b``) that have an edge to another node.

    Every step connects each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until all components are
    stars: a number of steps that is logarithmic in the graph's size.  Only
    minima are gathered by node, and they are stored before they are joined: Spark
    then knows their size and can split the edges of a node that has very many.
    """
    prepare(edges.sparkSession)
    stars = _edges(edges).checkpoint()
    before = _checksum(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        large = _edges(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))).checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = _edges(small.select("e.a", "e.b")).checkpoint()
        after = _checksum(stars)
        if after == before:
            break
        before = after
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
