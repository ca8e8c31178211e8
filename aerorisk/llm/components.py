"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    ``links`` has columns a and b; direction, repeats, loops and nulls don't
    matter. Every round hangs the neighbours of a node on the smallest of
    them, first the larger neighbours, then the smaller, until only stars are
    left. That takes about log(nodes) rounds, whatever the shape, and each
    node's smallest neighbour comes from a partial aggregation, so a node may
    have any number of links.
    """
    stars, before = keep(_down(links.select("a", "b")), "links"), None
    while (now := _state(stars)) != before:
        before = now
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _down(_hang(both).where("a > via"))
        stars = keep(_down(_hang(stars).unionAll(stars.groupBy("a").agg(F.min("b").alias("b")).withColumn("via", F.col("a")))), "links")
    roots = stars.select("b", "b").distinct()
    return stars.unionAll(roots).toDF("node", "component")


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _hang(links: DataFrame) -> DataFrame:
    """Link each b to the smallest of a and a's neighbours; ``via`` is a."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"), F.col("a").alias("via"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())
