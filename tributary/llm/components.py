"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import saved


def _only_stars(links: DataFrame) -> bool:
    """Whether each node is either a centre ``v`` or linked once, as ``u``, to a centre."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("linked"), F.lit(0).alias("centre"))
    ends = ends.union(links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("linked").alias("linked"), F.max("centre").alias("centre")).where("linked + centre > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, its component's smallest node.  This is
    union-find as table operations.  In turns, each node's larger and then its
    smaller neighbours are linked to the least node that it knows.  The number
    of turns grows with the logarithm of the longest path.  A node with very
    many links is never gathered: only minima are grouped, and the joins on
    them can be split.  The turns end when every component is a star around
    its smallest node; links that form stars from the start need no turn.
    """
    current = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _only_stars(current):
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        grown = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lower = grown.groupBy("u").agg(F.min("v").alias("m"))
        moved = grown.join(lower, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = saved(moved.union(lower).distinct(), "links")
    least = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return least.union(least.select("component", "component").distinct())
