"""Connected components of a graph given as links, by alternating star operations.

In the large star each node hands its larger neighbours to the smallest node near it;
in the small star it does so with its smaller ones. The number of links never grows,
distances shrink by a constant factor each time, and no task ever holds all links of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwash.session import stage


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` (or each larger one, in the large star) to the smallest of all."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    joined = links.join(least, links.a == least.k)
    near = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else \
        joined.select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x")).select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))
    return near.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of one comparable type; direction, repeats, loops and NULLs do not matter.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = mark
        both = links.union(links.select("b", "a"))
        links = stage(_hand_over(_hand_over(both, larger=True), larger=False), "links")
