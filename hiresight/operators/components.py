"""Connected components of a graph given as a table of links.

Each round replaces the links of every node by links to the smallest node near
it: first for all its larger neighbours, then for all its smaller ones. Paths
shrink by a constant factor or better, so the number of rounds grows with the
logarithm of the longest path, and the graph ends as one star for each component.
A round is made of partial minimum aggregates and joins with one row for each
node, so that a node with very many links is combined before its shuffle and
its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of two id columns.

    The component is its smallest node. Links may repeat and point either way;
    links with a null end count for nothing, and a node linked only with itself is
    its own component.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    own = links.where("a = b").select("a", "b")
    graph = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = graph.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = _to_smallest(large)
        graph = materialize(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(small.select("a", F.col("m").alias("b"))).distinct())
    roots = graph.select(F.col("b").alias("a"), "b").distinct()
    return (graph.unionByName(roots).unionByName(own)
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
