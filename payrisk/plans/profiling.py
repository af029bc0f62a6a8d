"""Profiling jobs over the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.columns import derived_features
from payrisk.operators import profile as pr
from payrisk.operators.quality import duplicate_summary
from payrisk.plans.common import describe_sql, nn_sql as _nn, payments
from payrisk.schema import DATA_COLUMNS, DERIVED_FEATURES

NUMERIC_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                   "isFraud", "isFlaggedFraud"]


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count, column count, and each column's name, position and type."""
    return pr.dataset_profile(payments(spark, base))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column and in total."""
    return pr.null_counts(payments(spark, base))


_DOUBLES = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}
NULL_COUNTS_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))" if c in _DOUBLES else "") + ") AS missing FROM payments"
    for c in ["seq"] + DATA_COLUMNS) + """
)
SELECT * FROM c UNION ALL SELECT '__total__', sum(missing) FROM c
"""


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """All rows, distinct records (seq ignored) and the repeats beyond the first."""
    return duplicate_summary(payments(spark, base))


DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM payments GROUP BY {", ".join(DATA_COLUMNS)})
SELECT sum(n) AS rows, count(*) AS distinct_records, sum(n) - count(*) AS duplicates FROM g
"""


def type_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each exact non-null type value."""
    return pr.value_counts(payments(spark, base), "type")


TYPE_VALUE_COUNTS_SQL = "SELECT type, count(*) AS rows FROM payments WHERE type IS NOT NULL GROUP BY type"


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Normal and fraud rows and the fraud percentage."""
    return pr.class_balance(payments(spark, base))


CLASS_BALANCE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE isFraud = 0) AS normal, count(*) FILTER (WHERE isFraud = 1) AS fraud,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE isFraud = 1) / count(*) END AS fraud_pct
FROM payments
"""


def type_label_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled counts of each type against the fraud label."""
    return pr.crosstab(payments(spark, base), "type", "isFraud", [0, 1], "label_")


TYPE_LABEL_CROSSTAB_SQL = """
SELECT type, count(*) FILTER (WHERE isFraud = 0) AS label_0, count(*) FILTER (WHERE isFraud = 1) AS label_1
FROM payments WHERE type IS NOT NULL GROUP BY type
"""


def fraud_rate_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Rows, frauds and fraud rate per exact type value."""
    return pr.rate_by(payments(spark, base), "type")


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS total, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate
FROM payments WHERE type IS NOT NULL GROUP BY type
"""


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    return pr.describe(payments(spark, base), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = describe_sql("payments", NUMERIC_COLUMNS)


def class_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount and mean derived features per class."""
    df = payments(spark, base).withColumns(derived_features())
    return pr.group_means(df, "isFraud", ["amount"] + DERIVED_FEATURES)


_DERIVED_SELECT = """oldbalanceOrg - newbalanceOrig AS origin_balance_diff,
       newbalanceDest - oldbalanceDest AS dest_balance_diff,
       CASE WHEN oldbalanceOrg + 1 = 0 THEN NULL ELSE amount / (oldbalanceOrg + 1) END AS amount_balance_ratio,
       CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS account_drained,
       CASE WHEN NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000 THEN 1 ELSE 0 END AS high_value_txn"""


CLASS_MEANS_SQL = f"""
WITH d AS (SELECT isFraud, amount, {_DERIVED_SELECT} FROM payments)
SELECT isFraud, {", ".join(f"avg({_nn(c)}) AS {c}" for c in ["amount"] + DERIVED_FEATURES)}
FROM d GROUP BY isFraud
"""


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram of amounts in 50 bins."""
    return pr.histogram(payments(spark, base), "amount", 50)


def histogram_sql(source: str, column: str, bins: int) -> str:
    """DuckDB SQL of :func:`payrisk.operators.profile.histogram`."""
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS v FROM {source} WHERE {column} IS NOT NULL AND NOT isnan(CAST(CAST({column} AS VARCHAR) AS DOUBLE))),
b AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins + 1}) t(i)),
c AS (SELECT CASE WHEN mx = mn THEN 1 ELSE least({bins}, CAST(floor((v - mn) / ((mx - mn) / {bins}.0)) AS INTEGER) + 1) END AS bin,
             count(*) AS rows FROM v, b GROUP BY 1)
SELECT g.bin,
       CASE WHEN mx = mn THEN mn ELSE mn + (g.bin - 1) * (mx - mn) / {bins}.0 END AS lo,
       CASE WHEN mx = mn THEN mn WHEN g.bin = {bins} THEN mx ELSE mn + g.bin * (mx - mn) / {bins}.0 END AS hi,
       coalesce(c.rows, 0) AS rows
FROM g, b LEFT JOIN c ON g.bin = c.bin
"""


AMOUNT_HISTOGRAM_SQL = histogram_sql("payments", "amount", 50)


def amount_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of amounts on 200 points, Scott's bandwidth."""
    return pr.kernel_density(payments(spark, base), "amount", 200)


AMOUNT_DENSITY_SQL = """
WITH v AS (SELECT amount AS v FROM payments WHERE amount IS NOT NULL AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE))),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, (mn - 3 * h) + ((mx + 3 * h) - (mn - 3 * h)) * i / 199.0 AS x, h, n
      FROM range(0, 200) t(i), s)
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) / n AS density
FROM g, v GROUP BY point, x, h, n
"""


def box_stats_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of amount per class."""
    return pr.box_stats(payments(spark, base), "amount", "isFraud")


BOX_STATS_BY_CLASS_SQL = """
WITH v AS (SELECT isFraud, amount AS v FROM payments WHERE amount IS NOT NULL AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE))),
q AS (SELECT isFraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY isFraud),
w AS (SELECT q.isFraud, q1, median, q3,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (isFraud) GROUP BY q.isFraud, q1, median, q3)
SELECT w.isFraud, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE v < lower_whisker OR v > upper_whisker) AS outliers
FROM w JOIN v USING (isFraud) GROUP BY ALL
"""

CORRELATION_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
                       "isFraud", "isFlaggedFraud"] + DERIVED_FEATURES


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of raw and derived numeric columns."""
    df = payments(spark, base).withColumns(derived_features())
    return pr.correlation_long(df, CORRELATION_COLUMNS)


def _corr_sql() -> str:
    cols = CORRELATION_COLUMNS
    pairs = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            pairs.append(f"""SELECT '{a}' AS a, '{b}' AS b,
  CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR stddev_samp({a}) FILTER (WHERE {both}) = 0
            OR stddev_samp({b}) FILTER (WHERE {both}) = 0 THEN NULL
       ELSE covar_samp({a}, {b}) FILTER (WHERE {both})
            / (stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both})) END AS correlation
FROM d""")
    sel = ", ".join(f"{_nn(c)} AS {c}" for c in cols)
    return (f"WITH r AS (SELECT step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, "
            f"isFraud, isFlaggedFraud, {_DERIVED_SELECT} FROM payments),\nd AS (SELECT {sel} FROM r)\n"
            + "\nUNION ALL\n".join(pairs))


CORRELATION_MATRIX_SQL = _corr_sql()
