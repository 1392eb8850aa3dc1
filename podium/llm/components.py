"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node but the roots.

    ``links`` has columns ``a`` and ``b``. Each round first ties a node's larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Links never multiply, and long chains shorten geometrically.
    Minima are aggregated before a join, so a node with many links is never gathered.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outer = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            # A node without smaller neighbours is the least itself; others still need their own link to it.
            least.filter("least < a").select("a", F.col("least").alias("b"))
        ).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        links = stored(inner.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
