"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one integer type, in any order and with repeats; a row with a null is
    no link. Returns ``node``, ``root`` for every node that has a link to another one, but for the
    roots themselves.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Both are a grouped minimum and a join, so a node with very
    many links is combined map-side and its join partition can be split.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"), (F.col(a) != F.col(b)).alias("real"))
    pairs = stored(pairs.where("real").select("node", "root").distinct(), "links")
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs
        before = now
        both = pairs.unionAll(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.distinct()
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(smaller.unionAll(low).distinct(), "links")
