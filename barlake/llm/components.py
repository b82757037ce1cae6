"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour.  Partial aggregation reduces a node with many links before the shuffle."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    ``links`` holds two long columns, ``a`` and ``b``.  In turn every node ties
    its larger and its smaller neighbours to the smallest one it knows, until
    each component is a star around its smallest node.  The table of links never
    grows, and each pass is cut from the work before it by a checkpoint.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to_least = both.join(_nearest(both), "a").where("b > a")
        links = to_least.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = _nearest(links)
        rest = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = rest.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
