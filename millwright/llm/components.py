"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (long columns a and b), named by its least node.

    Alternates two steps until nothing changes: each node passes its least neighbour to the
    larger ones, then to the smaller ones. The table stays as small as the links, and the
    number of rounds grows with the logarithm of the longest path. Returns node and root.
    Links with a null end are ignored; a link from a node to itself makes it a component.
    """
    spark = links.sparkSession
    own = links.where("a is not null and b is not null")
    edges = stored(own.selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a > b")
    sign = None
    while True:
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = stored(small.select(pairs.alias("e")).select("e.*").where("a > b").distinct(), "links")
        now = edges.selectExpr("count(*)", "sum(cast(xxhash64(a, b) as decimal(38, 0)))").first()
        if now == sign:
            break
        sign = now
    roots = edges.selectExpr("a node", "b root")
    return nodes.join(roots, "node", "left").selectExpr("node", "coalesce(root, node) root")
