"""Connected components of a large graph, by repeated joins of narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b).

    A component is named by its smallest node.  Each pass hangs every node
    and its larger neighbours on the smallest neighbour, alternately for all
    neighbours and for the smaller ones; this keeps the components, shortens
    paths quickly and ends in stars.  Every pass is stored, so lost executors
    cost one pass.  No node's neighbours are ever gathered in one place.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(smallest, "a")
        following = stored(
            hung.select("a", F.col("m").alias("b"))
            .unionByName(hung.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        # Stars only: no centre hangs on another node, and no node on two.
        centres = following.select(F.col("b").alias("a")).distinct()
        if (following.join(centres, "a", "left_semi").isEmpty()
                and following.groupBy("a").count().where("count > 1").isEmpty()):
            break
        current = following
    nodes = following.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
