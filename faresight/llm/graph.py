"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from every vertex that has a link.

    links: columns x and y (long, any order, repeats allowed). Returns x and component,
    one row per linked vertex. Every step hangs each vertex's neighbours onto the smallest
    of them, first the larger neighbours and then the others, until nothing moves; the
    number of steps grows with the logarithm of the longest chain. Minimums are taken by
    partial aggregation, so a vertex with very many links is no problem.
    """
    edges = saved(links.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("low"))
        larger = both.join(low, "x").where("y > x").select(F.col("y").alias("x"), F.col("low").alias("y"))
        larger = larger.distinct()
        low = larger.groupBy("x").agg(F.min("y").alias("low"))
        hung = larger.join(low, "x")
        moved = hung.where("y != low").select(F.col("y").alias("x"), F.col("low").alias("y"))
        after = saved(moved.unionByName(low.withColumnRenamed("low", "y")).distinct(), "links")
        # settled once every vertex hangs on a vertex that hangs on none
        roots = after.select(F.col("y").alias("x")).distinct()
        if after.join(roots, "x", "left_semi").isEmpty() and after.groupBy("x").count().where("count > 1").isEmpty():
            return after.select("x", F.col("y").alias("component")).unionByName(roots.select("x", F.col("x").alias("component")))
        edges = after
