"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for every node of ``links`` (columns a, b).

    Alternates two steps until nothing changes: every node ties its greater
    neighbours, then its lesser ones, to the least node it knows.  The number
    of rounds grows with the logarithm of a component's size; every round is
    written to the shared folder.  Nodes with very many neighbours are handled
    by aggregates and joins, which split them over tasks.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = None
    while True:
        # Greater neighbours of each node go to the least neighbour.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        # Lesser neighbours, and the node itself, go to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = written(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
