"""Preparation jobs: validation, cleaning, feature matrices, encoders, the scaler and splits.

Each job reads the payments table and returns a DataFrame. Fitted state (a
vocabulary, the scaler) is written to the shared folder and read back before
it is applied, so what is applied is exactly what was stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import features as fe
from payrisk.operators import quality as qa
from payrisk.operators import sampling as sa
from payrisk.operators.evaluate import feature_gaps
from payrisk.plans.common import payments
from payrisk.schema import ANOMALY_FEATURES, DATA_COLUMNS
from payrisk.session import run_dir

PAYMENT_COLUMNS = ["seq"] + DATA_COLUMNS
_DATA_LIST = ", ".join(DATA_COLUMNS)
_PAYMENT_LIST = ", ".join(PAYMENT_COLUMNS)

# DuckDB: a double that is NaN.
def _isnan(c: str) -> str:
    return f"isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


def valid_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Payments with a non-negative amount, four balances and a known type, unchanged."""
    return qa.valid_transactions(payments(spark, base)).select(*PAYMENT_COLUMNS)


VALID_WHERE_SQL = """amount IS NOT NULL AND amount >= 0
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL
  AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')"""

VALID_TRANSACTIONS_SQL = f"SELECT {_PAYMENT_LIST} FROM payments WHERE {VALID_WHERE_SQL}"

COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL AND NOT {_isnan(c)}"
    for c in ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"])


def incomplete_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """seq, kept and the first missing required number as the reason.

    The rejected rows are also counted per reason (one small aggregate) and
    the counts written as the table ``reject_counts`` under ``out_dir``
    (by default a new folder in the shared folder).
    """
    marked = qa.mark_incomplete(payments(spark, base)).select("seq", "kept", "reason")
    out_dir = out_dir or run_dir(spark, "incomplete_rejects")
    qa.reject_counts(marked).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "reject_counts"))
    return marked


INCOMPLETE_REJECTS_SQL = "SELECT seq, reason IS NULL AS kept, reason FROM (SELECT seq, CASE " + " ".join(
    f"WHEN {c} IS NULL OR {_isnan(c)} THEN '{c}'"
    for c in ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
) + " END AS reason FROM payments)"


def dedupe_payments(spark: SparkSession, base: str) -> DataFrame:
    """One row per group of identical records: the one first in file order."""
    return qa.dedupe_records(payments(spark, base)).select(*PAYMENT_COLUMNS)


DEDUPE_PAYMENTS_SQL = f"""
SELECT {_PAYMENT_LIST} FROM payments
WHERE seq IN (SELECT min(seq) FROM payments GROUP BY {_DATA_LIST})
"""


def schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Required columns, their types and order; fails when any is not ok.

    Only the table's schema is read. The report is returned when every
    column fits; otherwise :class:`payrisk.operators.quality.SchemaMismatch`
    is raised before any job can run on a malformed table.
    """
    df = payments(spark, base)
    report = qa.schema_report(spark, df)
    qa.assert_schema(df)
    return report


def forward_fill_balances(spark: SparkSession, base: str) -> DataFrame:
    """Each null or NaN of step, type, amount, the balances and nameDest filled from earlier rows."""
    cols = ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
            "newbalanceDest", "nameDest"]
    return qa.forward_fill(payments(spark, base), "seq", cols).select(*PAYMENT_COLUMNS)


def _ffill_sql() -> str:
    cols = ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
            "newbalanceDest", "nameDest"]
    doubles = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}
    sel = []
    for c in PAYMENT_COLUMNS:
        if c in cols:
            v = f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END" if c in doubles else c
            sel.append(f"last_value({v} IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
                       f"AND CURRENT ROW) AS {c}")
        else:
            sel.append(c)
    return "SELECT " + ", ".join(sel) + " FROM payments"


FORWARD_FILL_BALANCES_SQL = _ffill_sql()


def anomaly_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """seq and the anomaly model's ten features as doubles, in model order."""
    return fe.anomaly_features(payments(spark, base), keep=["seq"])


def _features_sql(source: str = "payments") -> str:
    nums = [f"CAST({c} AS DOUBLE) AS {c}" for c in
            ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]]
    dums = [f"CASE WHEN type = '{t}' THEN 1.0 ELSE 0.0 END AS type_{t}"
            for t in ["CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]]
    return f"SELECT seq, {', '.join(nums + dums)} FROM {source}"


ANOMALY_FEATURE_MATRIX_SQL = _features_sql()


def scorable_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments a model can use: valid and with every required number present."""
    return qa.scorable(payments(spark, base))


def fitted_scaler(spark: SparkSession, base: str) -> fe.Scaler:
    """The scaler fitted on every scorable payment (repeats count each time)."""
    return fe.fit_scaler(fe.anomaly_features(scorable_payments(spark, base)))


def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    """feature, position, mean and scale (population deviation, 1 when 0) of the ten features."""
    return fe.scaler_table(spark, fitted_scaler(spark, base))


_SCORABLE_SQL = f"SELECT * FROM payments WHERE {VALID_WHERE_SQL} AND {COMPLETE_SQL}"


def _scaler_sql() -> str:
    parts = []
    for i, f in enumerate(ANOMALY_FEATURES, start=1):
        parts.append(f"SELECT '{f}' AS feature, {i} AS position, avg({f}) AS mean, "
                     f"CASE WHEN stddev_pop({f}) = 0 OR stddev_pop({f}) IS NULL THEN 1.0 ELSE stddev_pop({f}) END"
                     f" AS scale FROM f")
    return f"WITH f AS ({_features_sql('(' + _SCORABLE_SQL + ')')})\n" + "\nUNION ALL\n".join(parts)


SCALER_FIT_SQL = _scaler_sql()


def scaled_features(spark: SparkSession, base: str) -> DataFrame:
    """seq and scaled_<feature> for every payment, with the scaler fitted on scorable rows."""
    scaler = fitted_scaler(spark, base)
    return scaler.apply(fe.anomaly_features(payments(spark, base), keep=["seq"]), keep=["seq"])


SCALED_FEATURES_SQL = (
    f"WITH s AS ({SCALER_FIT_SQL}), f AS ({_features_sql()})\nSELECT seq, "
    + ", ".join(f"({f} - (SELECT mean FROM s WHERE feature = '{f}')) / (SELECT scale FROM s WHERE feature = '{f}')"
                f" AS scaled_{f}" for f in ANOMALY_FEATURES)
    + " FROM f")


def feature_contribution(spark: SparkSession, base: str) -> DataFrame:
    """Scaled features ranked by the gap between their fraud and normal means."""
    rows = scorable_payments(spark, base)
    scaler = fitted_scaler(spark, base)
    scaled = scaler.apply(fe.anomaly_features(rows, keep=["isFraud"]), keep=["isFraud"], prefix="")
    return feature_gaps(scaled, ANOMALY_FEATURES)


def _contribution_sql() -> str:
    sc = f"({_SCORABLE_SQL})"
    f = _features_sql(sc).replace("SELECT seq,", "SELECT seq, isFraud,")
    parts = []
    for name in ANOMALY_FEATURES:
        v = f"(({name} - (SELECT mean FROM s WHERE feature = '{name}')) / (SELECT scale FROM s WHERE feature = '{name}'))"
        parts.append(f"SELECT '{name}' AS feature, avg({v}) FILTER (WHERE isFraud = 1) AS fm, "
                     f"avg({v}) FILTER (WHERE isFraud = 0) AS nm, stddev_pop({v}) FILTER (WHERE isFraud = 1) AS fs FROM f")
    return (f"WITH s AS ({SCALER_FIT_SQL}), f AS ({f}), g AS (\n" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT feature, round(fm, 4) AS fraud_mean, round(nm, 4) AS normal_mean, round(abs(fm - nm), 4) AS gap, "
            "round(fs, 4) AS fraud_std, CAST(row_number() OVER (ORDER BY abs(fm - nm) DESC NULLS LAST, feature) AS INTEGER)"
            " AS rank FROM g")


FEATURE_CONTRIBUTION_SQL = _contribution_sql()


def high_value_quantile(spark: SparkSession, base: str) -> DataFrame:
    """seq, the table's exact 95th percentile of amount and the 0/1 flag above it."""
    return fe.quantile_flag(payments(spark, base), "amount", 0.95, "high_value_txn").select(
        "seq", "threshold", "high_value_txn")


HIGH_VALUE_QUANTILE_SQL = f"""
WITH t AS (SELECT quantile_cont(amount, 0.95) AS threshold FROM payments
           WHERE amount IS NOT NULL AND NOT {_isnan('amount')})
SELECT seq, threshold,
       CASE WHEN amount IS NOT NULL AND NOT {_isnan('amount')} AND amount > threshold THEN 1 ELSE 0 END AS high_value_txn
FROM payments, t
"""


def high_value_quantile_approx(spark: SparkSession, base: str) -> DataFrame:
    """A 95th percentile of amount within 0.001 x n in rank, with exact n and count above."""
    return fe.approx_quantile_check(payments(spark, base), "amount", 0.95, accuracy=10_000)


def _stored_vocabulary(spark: SparkSession, df: DataFrame, column: str, job: str,
                       out_dir: str | None) -> DataFrame:
    path = os.path.join(out_dir or run_dir(spark, job), "vocabulary")
    fe.fit_vocabulary(df, column).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def one_hot_fitted(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """(seq, category, value) for every payment and every learned type but the first.

    The vocabulary (distinct types, sorted by code point) is stored under
    ``out_dir`` (by default a new folder in the shared folder) and read back.
    """
    df = payments(spark, base)
    vocab = _stored_vocabulary(spark, df, "type", "one_hot_fitted", out_dir)
    return fe.one_hot_long(df, vocab, "type", "seq")


ONE_HOT_FITTED_SQL = """
WITH v AS (SELECT type AS category, row_number() OVER (ORDER BY type) - 1 AS code
           FROM (SELECT DISTINCT type FROM payments WHERE type IS NOT NULL))
SELECT seq, category, CASE WHEN p.type = v.category THEN 1 ELSE 0 END AS value
FROM payments p, v WHERE v.code > 0
"""


def label_encode_type(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """seq, type and its 0-based alphabetical code; the vocabulary is stored for reuse."""
    df = payments(spark, base)
    vocab = _stored_vocabulary(spark, df, "type", "label_encode_type", out_dir)
    return fe.label_encode(df.select("seq", "type"), vocab, "type", "type_code").select(
        "seq", "type", "type_code")


LABEL_ENCODE_TYPE_SQL = """
WITH v AS (SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code
           FROM (SELECT DISTINCT type FROM payments WHERE type IS NOT NULL))
SELECT p.seq, p.type, v.type_code FROM payments p JOIN v ON p.type = v.type
"""


def stratified_split(spark: SparkSession, base: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """seq, isFraud and split, with exactly round-half-up(0.2 x class count) test rows per class."""
    return sa.stratified_split(payments(spark, base).select("seq", "isFraud"), "isFraud", "seq",
                               test_share, seed).select("seq", "isFraud", "split")


def random_split(spark: SparkSession, base: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """seq and split, each row in test with probability 0.2 fixed by seed and seq."""
    return sa.random_split(payments(spark, base).select("seq"), "seq", test_share, seed).select("seq", "split")


def sample_rows(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) seeded payments, all columns."""
    return sa.sample_rows(payments(spark, base), n, "seq", seed).select(*PAYMENT_COLUMNS)
