"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; links to oneself, repeated links and links
    with a null end are ignored.  Returns ``node`` and ``component`` for each node with a link.

    Alternates two steps until nothing changes: every larger neighbour of a node moves to the node's
    smallest neighbour, then every smaller one does.  Trees turn into stars in a logarithmic number of
    rounds.  Both steps take minima before they join, so a node with very many links is no hot spot.
    """
    ends = links.where(F.col("a") != F.col("b"))
    ends = ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    ends, before = stored(ends, "links"), None
    while True:
        seen = ends.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return ends.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                ends.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = seen
        both = ends.union(ends.select("lo", "hi")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        wide = both.where("other > node").join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))
        wide = wide.distinct()
        lowest = wide.groupBy("hi").agg(F.min("lo").alias("low"))
        narrow = wide.join(lowest, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        ends = stored(narrow.union(lowest.select("hi", "low")).distinct(), "links")
