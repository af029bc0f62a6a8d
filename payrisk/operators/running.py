"""Running totals in the order of a value, without a task that sorts the whole table."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(steps: DataFrame, value: str, sums: dict[str, str], by: tuple[str, ...] = (), range_rows: int = 1 << 20) -> DataFrame:
    """Adds each name in ``sums``: the total of its column over the rows up to this ``value``, apart for each ``by``.

    ``steps`` has one row for each ``by`` and ``value``. The values are cut into ranges of about ``range_rows`` rows;
    totals run inside each range and start from those of the ranges below.
    """
    ranges = max(1, -(-steps.count() // range_rows))
    within = Window.partitionBy(*by, "__range").orderBy(value)
    if ranges == 1:
        return steps.withColumn("__range", F.lit(0)).withColumns({name: F.sum(c).over(within) for name, c in sums.items()}).drop("__range")
    cuts = sorted(set(steps.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    placed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=value, outputCol="__range", handleInvalid="keep").transform(steps)
    below = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = placed.groupBy(*by, "__range").agg(*[F.sum(c).alias(f"__{name}") for name, c in sums.items()]).withColumns(
        {f"__{name}": F.coalesce(F.sum(f"__{name}").over(below), F.lit(0)) for name in sums})
    keys = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*by, "__range")]
    return placed.withColumns({name: F.sum(c).over(within) for name, c in sums.items()}).alias("p").join(starts.alias("s"), keys).select(
        *[f"p.{c}" for c in steps.columns], *[(F.col(f"p.{name}") + F.col(f"s.__{name}")).alias(name) for name in sums])
