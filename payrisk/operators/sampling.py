"""Seeded splits and samples that do not depend on partitioning.

Every random draw is a hash of (seed, key), so reruns, retries after a lost
executor and different partitionings all give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import unit_hash

# Hash buckets used to find each class's cut without ranking the whole class.
SPLIT_BUCKETS = 1 << 16


def random_split(df: DataFrame, key: str = "seq", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: each row is 'test' with probability ``test_share``, fixed by seed and key."""
    return df.withColumn("split", F.when(unit_hash(seed, key) < test_share, "test").otherwise("train"))


def stratified_split(df: DataFrame, label: str = "isFraud", key: str = "seq", test_share: float = 0.2,
                     seed: int = 42, buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Adds ``split`` with exactly round-half-up(test_share x class count) 'test' rows per class.

    The test rows of a class are the ones with the smallest hash of (seed, key).
    Instead of ranking a whole class in one task, rows are counted per hash
    bucket; the running count over that small table finds the bucket holding
    each class's cut, and only that bucket is ranked.
    """
    u = unit_hash(seed, key)
    h = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("long"))
    # Per (class, bucket) counts: at most classes x buckets rows, whatever the table size.
    counts = h.groupBy(F.col(label).alias("_lbl"), "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_class = Window.partitionBy("_lbl")
    running = Window.partitionBy("_lbl").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = (counts.withColumn("_n", F.sum("_c").over(per_class))
                    .withColumn("_cum", F.sum("_c").over(running))
                    .withColumn("_k", F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5)).cast("long")))
    # The bucket where the running count first reaches k: one row per class.
    cuts = (counts.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                  .select("_lbl", F.col("_b").alias("_cut"),
                          (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_need")))
    # Only the rows of each class's cut bucket are ranked.
    edge_rows = (h.select(F.col(label).alias("_l2"), "_b", "_u", F.col(key).alias("_key"))
                  .join(F.broadcast(cuts), F.col("_l2").eqNullSafe(F.col("_lbl")) & (F.col("_b") == F.col("_cut")))
                  .select("_lbl", "_u", "_key", "_need"))
    order = Window.partitionBy("_lbl").orderBy("_u", "_key")
    edges = (edge_rows.withColumn("_rn", F.row_number().over(order))
                      .filter(F.col("_rn") == F.col("_need"))
                      .select(F.col("_lbl").alias("_lbl2"), F.struct("_u", "_key").alias("_edge")))
    bounds = cuts.join(edges, F.col("_lbl").eqNullSafe(F.col("_lbl2")), "left").drop("_lbl2")
    out = h.join(F.broadcast(bounds), h[label].eqNullSafe(F.col("_lbl")), "left").drop("_lbl")
    is_test = (F.col("_cut").isNotNull() & (
        (F.col("_b") < F.col("_cut"))
        | ((F.col("_b") == F.col("_cut")) & (F.struct(F.col("_u"), F.col(key).alias("_key")) <= F.col("_edge")))))
    return out.withColumn("split", F.when(is_test, "test").otherwise("train")) \
              .drop("_u", "_b", "_cut", "_need", "_edge")


def sample_rows(df: DataFrame, n: int, key: str = "seq", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    The rows with the n smallest hashes; Spark keeps a top-n per task and
    merges them, so no task sorts the table.
    """
    return df.orderBy(unit_hash(seed, key), F.col(key)).limit(n)
