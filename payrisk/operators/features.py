"""Feature matrices, encoders and the standard scaler.

Fitting is separate from applying. A fitted encoder or scaler is a small table
(one row per category or feature); applying it is a projection with literals
or a broadcast join of that table, so it runs the same on batches and streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import is_number, type_dummies
from payrisk.operators.quantiles import quantiles
from payrisk.schema import ANOMALY_FEATURES, BALANCE_COLUMNS

NUMERIC_FEATURES = ["step", "amount"] + BALANCE_COLUMNS

# A vocabulary larger than this is joined with a shuffle instead of a broadcast.
BROADCAST_VOCABULARY_LIMIT = 1_000_000


def anomaly_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the ten anomaly features as doubles, in model order.

    Numbers are cast (null stays null, NaN stays NaN); the four type dummies
    are 1.0 only for an exact type name, so CASH_IN, unknown and null give zeros.
    """
    keep = keep or []
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cols += [v.alias(k) for k, v in type_dummies("type").items()]
    return df.select(*keep, *cols)


@dataclass
class Scaler:
    """Per-feature mean and scale (population deviation, 1 where that is 0)."""

    features: list[str]
    means: list[float]
    scales: list[float]

    def to_rows(self):
        return [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]

    @classmethod
    def from_rows(cls, rows) -> "Scaler":
        rows = sorted(rows, key=lambda r: r[1])
        return cls([r[0] for r in rows], [float(r[2]) for r in rows], [float(r[3]) for r in rows])

    def columns(self, prefix: str = "scaled_"):
        """The scaled columns as expressions with literal parameters."""
        return {f"{prefix}{f}": (F.col(f) - F.lit(m)) / F.lit(s)
                for f, m, s in zip(self.features, self.means, self.scales)}

    def apply(self, df: DataFrame, keep: list[str] | None = None, prefix: str = "scaled_") -> DataFrame:
        keep = keep or []
        return df.select(*keep, *[v.alias(k) for k, v in self.columns(prefix).items()])


def fit_scaler(features: DataFrame, names: list[str] = ANOMALY_FEATURES) -> Scaler:
    """Mean and population deviation of each feature in one aggregate pass."""
    row = features.agg(*[F.avg(c).alias(f"m_{c}") for c in names],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in names]).first()
    means, scales = [], []
    for c in names:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(s) if s not in (None, 0.0) else 1.0)
    return Scaler(list(names), means, scales)


def scaler_table(spark, scaler: Scaler) -> DataFrame:
    return spark.createDataFrame(scaler.to_rows(), "feature string, position int, mean double, scale double")


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values sorted by code point, with their 0-based ``code``.

    The window runs over the distinct values only, so its single task holds
    the vocabulary, never the table.
    """
    distinct = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return distinct.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def _join_vocabulary(df: DataFrame, vocab: DataFrame, column: str, how: str) -> DataFrame:
    size = vocab.count()
    side = F.broadcast(vocab) if size <= BROADCAST_VOCABULARY_LIMIT else vocab
    return df.join(side, df[column] == side["value"], how).drop("value")


def label_encode(df: DataFrame, vocab: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out`` = the value's code; rows whose value is not in the vocabulary are dropped."""
    return _join_vocabulary(df, vocab, column, "inner").withColumnRenamed("code", out)


def one_hot_long(df: DataFrame, vocab: DataFrame, column: str, key: str) -> DataFrame:
    """(key, category, value) for every row and every category but the first (code 0)."""
    cats = [r["value"] for r in vocab.filter(F.col("code") > 0).orderBy("code").collect()]
    return df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"),
                 F.when(F.col(column) == c, 1).otherwise(0).alias("value")) for c in cats]
        or [F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("value"))])
    )).filter(F.col("category").isNotNull())


def quantile_flag(df: DataFrame, column: str, q: float, out: str) -> DataFrame:
    """Adds ``threshold`` (exact interpolated quantile of the column's numbers) and a 0/1 flag above it."""
    rows = quantiles(df, [column], [q]).collect()
    t = rows[0]["value"] if rows else None
    thr = F.lit(t).cast("double")
    flag = F.when(is_number(column) & thr.isNotNull() & (F.col(column) > thr), 1).otherwise(0)
    return df.withColumns({"threshold": thr, out: flag})


def approx_quantile_check(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantile (rank error n / accuracy) with exact n and count above."""
    vals = df.select(F.col(column).cast("double").alias("v")).filter(is_number("v"))
    t = vals.agg(F.percentile_approx("v", q, accuracy)).first()[0]
    thr = F.lit(t).cast("double")
    return vals.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("v") > thr).alias("above")) \
               .select(thr.alias("threshold"), "n", "above")
