"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Every round hangs the larger neighbours of a node on its smallest one, then
    the smaller ones, until the links are stars around the smallest nodes.  The
    number of rounds grows with the logarithm of the longest path.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a").filter("b = least").select("a", "b")
        )
        large = large.filter("a > b").distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least")).filter("a > b").distinct()
        links = written(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
