"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest reachable node) for every node of ``links`` (``a``, ``b``) but the roots.

    Each step hangs every node's larger neighbours, then its smaller ones, on the smallest of them. Long chains
    shrink by a constant factor a step, hubs stay links of one table, and nothing but one flag reaches the driver.
    """
    def oriented(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def unfinished(pairs: DataFrame) -> bool:
        """Whether some node hangs on two others, or on one that itself hangs on another."""
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("e"))
        roles = ends.groupBy("e.node").agg(F.sum("e.below").alias("below"), F.max("e.above").alias("above"))
        return not roles.where("below > 1 OR (below > 0 AND above > 0)").isEmpty()

    links = written(oriented(links), "links")
    while unfinished(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = written(oriented(larger), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = written(oriented(smaller.select("l.a", "l.b")), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
