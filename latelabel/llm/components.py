"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelabel.llm.store import written


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node but roots.

    ``links`` has two integer columns, the ends of undirected links.  In turn,
    every node hands its greater neighbours, then its lesser ones, to the least
    node it sees, until nothing changes; the number of turns grows with the
    logarithm of the longest chain.  Links of a node with many of them are
    reduced to a minimum before they are shuffled.
    """
    a, b = links.columns
    links = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links"
    )
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        greater = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = written(greater.where("node <> root").distinct(), "links")
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        lesser = links.join(least, "node")
        links = written(
            lesser.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(least.select("node", F.col("least").alias("root")))
            .where("node <> root")
            .distinct(),
            "links",
        )
    return links
