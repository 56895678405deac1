"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved


def _stars(links: DataFrame) -> DataFrame:
    """One step towards stars: every node hands its larger neighbours its smallest
    neighbour, then every node links its smaller neighbours, and itself, to the
    smallest of them. Only minima are gathered, never a node's whole list."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    handed = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = handed.groupBy("a").agg(F.min("b").alias("least"))
    smaller = handed.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has columns ``a`` and ``b``. Repeated links and links of a node
    to itself do no harm. Each step is saved, so a lost executor costs one step.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, links = now, saved(_stars(links), "links")
