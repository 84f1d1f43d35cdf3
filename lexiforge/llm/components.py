"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    links has the columns a and b. Alternating large and small stars: each
    round points every node's larger, then its smaller neighbours to the
    smallest one near, until nothing changes. Rounds grow with the logarithm
    of the graph. Each is a few joins and grouped minima, so a node may have
    any number of links.
    """
    edges = _tidy(links.select("a", "b")).checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tidy(_pointed(both, F.col("b") > F.col("a")))
        larger = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = _tidy(_pointed(larger, F.lit(True)).unionAll(_nearest(larger).select("a", F.col("near").alias("b")))).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pointed = edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    return pointed.unionAll(pointed.select("component", "component").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest of each node a and its neighbours b."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("near"))


def _pointed(edges: DataFrame, which) -> DataFrame:
    """Neighbours b of each node a, linked to the smallest node there instead."""
    near = _nearest(edges).withColumnRenamed("a", "centre")
    return edges.where(which).join(near, F.col("a") == F.col("centre")).select(F.col("b").alias("a"), F.col("near").alias("b"))
