"""Profiling aggregates over a transaction table.

All are aggregates with partial (map-side) and final phases; none moves
rows to the driver. Quantiles come from :mod:`payrisk.operators.quantiles`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import is_number, nan_to_null, ratio
from payrisk.operators.quantiles import quantiles


def dataset_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type name, row count and column count."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    rows = df.count()
    cols = spark.createDataFrame(fields, "column string, position int, data_type string")
    return cols.withColumns({"rows": F.lit(rows).cast("bigint"), "columns": F.lit(len(fields)).cast("int")})


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns) and a ``__total__`` row."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*exprs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("bigint").alias("missing"))
        for f in df.schema.fields])).alias("_c")).select("_c.*")
    total = wide.select(F.lit("__total__").alias("column"),
                        sum((F.col(f"`{f.name}`") for f in df.schema.fields), F.lit(0)).cast("bigint")
                        .alias("missing"))
    return long.unionByName(total)


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Frequency of each non-null value of ``column``, largest first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), column))


def class_balance(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """rows, normal, fraud and the fraud percentage; every row counts."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 0).alias("normal"),
        F.count_if(F.col(label) == 1).alias("fraud"),
    ).withColumn("fraud_pct", F.lit(100.0) * ratio(F.col("fraud"), F.col("rows")))


def crosstab(df: DataFrame, row: str, col: str, values: list, prefix: str) -> DataFrame:
    """Zero-filled counts of ``row`` (non-null) against the listed values of ``col``."""
    return (df.filter(F.col(row).isNotNull()).groupBy(row)
              .agg(*[F.count_if(F.col(col) == v).alias(f"{prefix}{v}") for v in values]))


def rate_by(df: DataFrame, key: str, label: str = "isFraud") -> DataFrame:
    """total, frauds and fraud_rate per non-null ``key``."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("frauds"))
              .withColumn("fraud_rate", ratio(F.col("frauds"), F.col("total"))))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear) and max per column, over numbers only.

    The moments ride along in the pass that brackets the quartiles.
    """
    moments = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    q = quantiles(df, columns, [0.25, 0.5, 0.75], extra=moments)
    wide = q.groupBy("column").agg(
        F.first("n").alias("count"), F.first("mean").alias("mean"), F.first("std").alias("std"),
        F.first("min").alias("min"), F.first("max").alias("max"),
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    # Columns without a single number still get a row, with count 0.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(F.broadcast(wide), "column", "left")
    return out.select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("mean").cast("double"), F.when(F.col("count") >= 2, F.col("std")).cast("double").alias("std"),
        F.col("min").cast("double"), "p25", "p50", "p75", F.col("max").cast("double"))


def group_means(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Mean of each column per ``key`` over non-null, non-NaN values."""
    return df.groupBy(key).agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns])


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of the numbers in ``column``; empty bins included.

    Bin i covers [lo, hi); the last bin also holds the maximum. When min = max,
    bin 1 holds everything and the others are empty with lo = hi = min.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).filter(is_number("v"))
    mn, mx = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lo double, hi double, rows bigint"
    if mn is None:
        return spark.createDataFrame([(i, None, None, 0) for i in range(1, bins + 1)], schema)
    if mn == mx:
        edges = [(i, mn, mn) for i in range(1, bins + 1)]
        bin_of = F.lit(1)
    else:
        width = (mx - mn) / bins
        edges = [(i, mn + (i - 1) * (mx - mn) / bins, mx if i == bins else mn + i * (mx - mn) / bins)
                 for i in range(1, bins + 1)]
        bin_of = F.least(F.lit(bins), F.floor((F.col("v") - F.lit(mn)) / F.lit(width)).cast("int") + 1)
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(edges, "bin int, lo double, hi double")
    return (grid.join(F.broadcast(counts), "bin", "left")  # at most ``bins`` rows
                .select("bin", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth s x n^(-1/5).

    The grid spans min - 3h to max + 3h. Each task adds up the kernel over its
    own values, so what is shuffled is one record per task and grid point.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).filter(is_number("v"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    schema = "point int, x double, density double"
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    lo, hi = st["mn"] - 3 * h, st["mx"] + 3 * h
    xs = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * n)

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, total = np.array(xs)[:, None], np.zeros(points)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 4096):
                total += np.exp(-((grid - values[start:start + 4096]) / h) ** 2 / 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(points), pa.int32()), pa.array(xs, pa.float64()), pa.array(total)],
                                         names=["point", "x", "part"])

    return vals.mapInArrow(kernel_sums, "point int, x double, part double").groupBy("point", "x").agg(
        (F.sum("part") * F.lit(norm)).alias("density"))


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and the outlier count of ``column`` per ``by`` value."""
    q = quantiles(df, [column], [0.25, 0.5, 0.75], by=[by])
    wide = q.groupBy(by).pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF(by, "q1", "median", "q3")
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1"))
    vals = df.select(by, F.col(column).cast("double").alias("v")).filter(is_number("v"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # One row per class: a broadcast of bounded size.
    joined = vals.join(F.broadcast(wide), by)
    # A value lies outside the whiskers exactly when it lies outside the fences, since each whisker is the
    # most extreme value inside its fence; so one pass gives both.
    return joined.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"))


def correlation_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are numbers.

    Null when fewer than two such rows or either side is constant there.
    Values are centred on their column means (one small aggregate), which keeps
    the sums of squares well conditioned. Each task then adds up masked matrix
    products of its batches, so what is shuffled is one record per task and
    pair. Minima and maxima decide constancy exactly.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    means = clean.agg(*[F.avg(c).alias(c) for c in columns]).first()
    centre = np.array([mean or 0.0 for mean in means])
    left, right = np.triu_indices(len(columns))
    pairs = [(columns[i], columns[j]) for i, j in zip(left, right, strict=True)]
    sums, lows, highs = ["n", "sx", "sy", "sxy", "sxx", "syy"], ["x0", "y0"], ["x1", "y1"]

    def co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(columns)
        total = np.zeros((4, size, size))  # by (a, b), over rows with both: rows, sum a, sum a x a, sum a x b
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - centre
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x, there = np.where(present, raw, 0.0), present.astype(float)
            total += np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])
            for other in range(size):
                both = present & present[:, other:other + 1]
                low[:, other] = np.minimum(low[:, other], np.where(both, raw, np.inf).min(axis=0))
                high[:, other] = np.maximum(high[:, other], np.where(both, raw, -np.inf).max(axis=0))
        rows, plain, squares, products = total
        values = [rows[left, right], plain[left, right], plain[right, left], products[left, right], squares[left, right],
                  squares[right, left], low[left, right], low[right, left], high[left, right], high[right, left]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(left)), pa.int32()), *map(pa.array, values)],
                                         names=["pair", *sums, *lows, *highs])

    parts = clean.mapInArrow(co_moments, ", ".join(["pair int", *(f"{c} double" for c in (*sums, *lows, *highs))]))
    m = parts.groupBy("pair").agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in lows],
                                  *[F.max(c).alias(c) for c in highs]).where("n > 0")
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    ok = (n >= 2) & (F.col("x1") > F.col("x0")) & (F.col("y1") > F.col("y0"))
    corr = F.when(ok, F.try_divide(cov, F.sqrt(F.greatest(vx, F.lit(0.0)) * F.greatest(vy, F.lit(0.0)))))
    found = m.select("pair", corr.alias("correlation"))
    # Every pair gets a row, also those without a single row where both are numbers.
    grid = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, a string, b string")
    named = grid.join(F.broadcast(found), "pair", "left")
    return named.select(F.inline(F.array(
        F.struct("a", "b", "correlation"),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "correlation")))).dropDuplicates(["a", "b"])
