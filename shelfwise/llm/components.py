"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import settle


def _fingerprint_of(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns ``a`` and ``b`` of the same ordered type; self links and
    repeats are ignored.  Returns ``node, component``, without nodes that have no link.

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each step is a
    grouped minimum and a join, so a node with very many links is summed map-side and
    never collected; the number of steps grows with the logarithm of the longest chain.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before, now = None, _fingerprint_of(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = settle(links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least).distinct())
        before, now = now, _fingerprint_of(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
