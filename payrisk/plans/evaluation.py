"""Evaluation jobs over the stand-in predictors ``rule`` and ``drained``.

They score every payments row against ``isFraud`` in a single conditional
aggregate and reshape the few resulting numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import evaluate as ev
from payrisk.operators.profile import describe
from payrisk.plans.common import describe_sql, payments
from payrisk.plans.rules import _PRED_SQL, PREDICTORS, _counts, with_predictors
from payrisk.session import run_dir


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """(predictor, actual, predicted, rows), all eight cells present."""
    return ev.confusion_long(_counts(spark, base))


CONFUSION_MATRIX_SQL = _PRED_SQL + """
SELECT predictor, a AS actual, b AS predicted, n AS rows FROM (
  SELECT predictor, 0 AS a, 0 AS b, tn AS n FROM c UNION ALL
  SELECT predictor, 0, 1, fp FROM c UNION ALL
  SELECT predictor, 1, 0, fn FROM c UNION ALL
  SELECT predictor, 1, 1, tp FROM c)
"""


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Cells and accuracy, precision, recall, f1 per predictor."""
    m = ev.binary_metrics(_counts(spark, base))
    return m.select("predictor", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


_METRICS_SQL = _PRED_SQL + """, m AS (
  SELECT *, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
), mm AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
)"""

BINARY_METRICS_SQL = _METRICS_SQL + """
SELECT predictor, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM mm
"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, f1 and support, accuracy and averages, per predictor."""
    return ev.classification_report(_counts(spark, base))


CLASSIFICATION_REPORT_SQL = _PRED_SQL + """, k AS (
  SELECT predictor, tp, fp, fn, tn, tp + fp + fn + tn AS total,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END AS acc
  FROM k
)
SELECT predictor, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT predictor, '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT predictor, 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT predictor, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT predictor, 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / total END, total FROM f
"""


def prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Predicted and actual class counts and the flagged share, per predictor."""
    return ev.prediction_summary(_counts(spark, base))


PREDICTION_SUMMARY_SQL = _PRED_SQL + """
SELECT predictor, tp + fp + fn + tn AS rows, tp + fp AS predicted_fraud, fn + tn AS predicted_normal,
       tp + fn AS actual_fraud, fp + tn AS actual_normal,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE 100.0 * (tp + fp) / (tp + fp + fn + tn) END AS anomaly_pct
FROM c
"""

ERROR_COLUMNS = ["seq", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def error_table(spark: SparkSession, base: str) -> DataFrame:
    return ev.error_rows(with_predictors(payments(spark, base)), PREDICTORS, keep=ERROR_COLUMNS).select(
        "predictor", "seq", "error", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
        "oldbalanceDest", "newbalanceDest")


def error_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every false negative and false positive of each predictor, with its features.

    The false negatives and false positives are also written as two Parquet
    tables (``false_negatives`` and ``false_positives``) under ``out_dir``, by
    default a new folder in the shared folder.
    """
    rows = error_table(spark, base)
    out_dir = out_dir or run_dir(spark, "error_rows")
    rows.write.mode("overwrite").partitionBy("error").parquet(os.path.join(out_dir, "errors"))
    written = spark.read.parquet(os.path.join(out_dir, "errors"))
    written.filter(F.col("error") == "FN").drop("error").write.mode("overwrite").parquet(
        os.path.join(out_dir, "false_negatives"))
    written.filter(F.col("error") == "FP").drop("error").write.mode("overwrite").parquet(
        os.path.join(out_dir, "false_positives"))
    return written.select("predictor", "seq", "error", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                          "oldbalanceDest", "newbalanceDest")


ERROR_ROWS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN type = 'TRANSFER' AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000 THEN 1 ELSE 0 END AS rule,
            CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS drained
  FROM payments
), l AS (
  SELECT 'rule' AS predictor, rule AS p, * FROM p UNION ALL SELECT 'drained', drained, * FROM p
)
SELECT predictor, seq, CASE WHEN isFraud = 1 THEN 'FN' ELSE 'FP' END AS error, type, amount,
       oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
FROM l WHERE (isFraud = 1 AND p = 0) OR (isFraud = 0 AND p = 1)
"""

PROFILE_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def missed_fraud_profile(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of the frauds the rule misses: step, amount and the four balances."""
    df = with_predictors(payments(spark, base)).filter((F.col("isFraud") == 1) & (F.col("rule") == 0))
    return describe(df, PROFILE_COLUMNS)


MISSED_FRAUD_PROFILE_SQL = describe_sql(
    "(SELECT * FROM payments WHERE isFraud = 1 AND NOT coalesce(type = 'TRANSFER' AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) "
    "AND amount > 200000, false))", PROFILE_COLUMNS)


def compare_predictors(spark: SparkSession, base: str) -> DataFrame:
    """Nine metrics of the rule (baseline) and the drained flag (challenger), with the change."""
    return ev.compare_two(ev.binary_metrics(_counts(spark, base)), "rule", "drained")


COMPARE_PREDICTORS_SQL = _METRICS_SQL + """, lm AS (
  SELECT predictor, 'accuracy' AS metric, accuracy AS v FROM mm UNION ALL
  SELECT predictor, 'precision', precision FROM mm UNION ALL
  SELECT predictor, 'recall', recall FROM mm UNION ALL
  SELECT predictor, 'f1', f1 FROM mm UNION ALL
  SELECT predictor, 'tp', tp FROM mm UNION ALL
  SELECT predictor, 'fp', fp FROM mm UNION ALL
  SELECT predictor, 'fn', fn FROM mm UNION ALL
  SELECT predictor, 'tn', tn FROM mm UNION ALL
  SELECT predictor, 'predicted_frauds', tp + fp FROM mm
)
SELECT metric, CAST(max(v) FILTER (WHERE predictor = 'rule') AS DOUBLE) AS baseline,
       CAST(max(v) FILTER (WHERE predictor = 'drained') AS DOUBLE) AS challenger,
       CAST(max(v) FILTER (WHERE predictor = 'drained') - max(v) FILTER (WHERE predictor = 'rule') AS DOUBLE) AS change
FROM lm GROUP BY metric
"""


def tradeoff_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Recall and precision change of drained over rule, extra false positives, promotion."""
    return ev.tradeoff(ev.binary_metrics(_counts(spark, base)), "rule", "drained")


TRADEOFF_ANALYSIS_SQL = _METRICS_SQL + """, w AS (
  SELECT max(recall) FILTER (WHERE predictor = 'rule') AS br, max(recall) FILTER (WHERE predictor = 'drained') AS cr,
         max(precision) FILTER (WHERE predictor = 'rule') AS bp, max(precision) FILTER (WHERE predictor = 'drained') AS cp,
         max(fp) FILTER (WHERE predictor = 'rule') AS bf, max(fp) FILTER (WHERE predictor = 'drained') AS cf
  FROM mm
)
SELECT cr - br AS recall_change, cp - bp AS precision_change, cf - bf AS fp_increase,
       cf - bf < 200 AS fp_acceptable, cr >= br AS promote
FROM w
"""

