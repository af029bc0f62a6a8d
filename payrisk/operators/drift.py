"""How far the distribution of each feature has moved from one table to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.running import running_totals
from payrisk.session import written


def _long(df: DataFrame, features: list[str], *keep: str) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))


def number_drift(past: DataFrame, live: DataFrame, features: list[str], range_rows: int = 1 << 20) -> DataFrame:
    """``day``, ``feature``, ``live_rows`` and ``distance``: the largest gap between the shares of values up to any one value.

    ``live`` has a ``day``. The share of a day only changes at the day's own values, so the gap is largest at one of
    them or just below it. Past rows are ranked once for all days; no task sorts a whole table.
    """
    counts = _long(live, features, "day").groupBy("day", "feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    days = written(counts, "live_values")
    both = _long(past, features).select("feature", "value", F.lit(1).alias("past")).unionByName(
        days.select("feature", "value", F.lit(0).alias("past")))
    ranked = running_totals(written(both.groupBy("feature", "value").agg(F.sum("past").alias("past")), "all_values"),
                            "value", {"past_up_to": "past"}, ("feature",), range_rows)
    seen = running_totals(days, "value", {"up_to": "rows"}, ("day", "feature"), range_rows)
    totals = days.groupBy("day", "feature").agg(F.sum("rows").alias("live_rows"))
    n = F.lit(past.count())
    at = F.abs(F.try_divide("past_up_to", n) - F.col("up_to") / F.col("live_rows"))
    under = F.abs(F.try_divide(F.col("past_up_to") - F.col("past"), n) - (F.col("up_to") - F.col("rows")) / F.col("live_rows"))
    return seen.join(ranked, ["feature", "value"]).join(totals, ["day", "feature"]).groupBy("day", "feature").agg(
        F.first("live_rows").alias("live_rows"), F.max(F.greatest(at, under)).alias("distance"))


def category_drift(past: DataFrame, live: DataFrame, feature: str) -> DataFrame:
    """As :func:`number_drift` for a text column: half the summed differences between the shares of its values."""
    n = F.lit(past.count())
    before = past.groupBy(F.col(feature).alias("value")).agg(F.try_divide(F.count(F.lit(1)), n).alias("share"))
    now = live.groupBy("day", F.col(feature).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    totals = now.groupBy("day").agg(F.sum("rows").alias("live_rows"))
    share = F.coalesce("share", F.lit(0.0))
    # Past values that a day lacks add their whole share: all shares, 1, less those of the values it has.
    gap = 1 + F.sum(F.abs(share - F.col("rows") / F.col("live_rows")) - share)
    return now.join(before, "value", "left").join(totals, "day").groupBy("day").agg(
        F.first("live_rows").alias("live_rows"), F.when(n > 0, F.greatest(gap / 2, F.lit(0.0))).alias("distance")).select(
        "day", F.lit(feature).alias("feature"), "live_rows", "distance")
