"""The documented high-value transfer rule and the stand-in predictors.

Before any model exists, two simple predictors are scored against the label:
``rule`` (a TRANSFER strictly above 200,000) and ``drained`` (the sender ends
at exactly 0). They exercise every evaluation job without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import columns as fc
from payrisk.functions.columns import account_drained, ratio
from payrisk.functions.metrics import metric_columns
from payrisk.operators.evaluate import confusion_counts
from payrisk.operators.quality import valid_transactions
from payrisk.plans.common import payments


def with_predictors(df: DataFrame) -> DataFrame:
    return df.withColumns({"rule": fc.rule_flag(), "drained": account_drained()})


PREDICTORS = {"rule": "rule", "drained": "drained"}


def rule_flag(spark: SparkSession, base: str) -> DataFrame:
    """seq, the rule's 0/1 flag and the stored legacy flag."""
    return payments(spark, base).select("seq", fc.rule_flag().alias("rule_flag"),
                                        F.col("isFlaggedFraud").alias("legacy_flag"))


RULE_FLAG_SQL = """
SELECT seq,
       CASE WHEN type = 'TRANSFER' AND amount IS NOT NULL AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000
            THEN 1 ELSE 0 END AS rule_flag,
       isFlaggedFraud AS legacy_flag
FROM payments
"""


def derived_features(spark: SparkSession, base: str) -> DataFrame:
    """seq and the five derived risk features."""
    return payments(spark, base).select("seq", *[v.alias(k) for k, v in fc.derived_features().items()])


DERIVED_FEATURES_SQL = """
SELECT seq,
       oldbalanceOrg - newbalanceOrig AS origin_balance_diff,
       newbalanceDest - oldbalanceDest AS dest_balance_diff,
       CASE WHEN oldbalanceOrg + 1 = 0 THEN NULL ELSE amount / (oldbalanceOrg + 1) END AS amount_balance_ratio,
       CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS account_drained,
       CASE WHEN amount IS NOT NULL AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000 THEN 1 ELSE 0 END AS high_value_txn
FROM payments
"""


def rule_quality_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction type among valid rows: fraud share and how well the rule catches it."""
    df = valid_transactions(payments(spark, base)).withColumn("rule", fc.rule_flag())
    counts = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
        F.count_if((F.col("isFraud") == 1) & (F.col("rule") == 1)).alias("tp"),
        F.count_if((F.col("isFraud") == 0) & (F.col("rule") == 1)).alias("fp"),
        F.count_if((F.col("isFraud") == 1) & (F.col("rule") == 0)).alias("fn"))
    m = metric_columns()
    return counts.select("type", "total", "frauds", ratio(F.col("frauds"), F.col("total")).alias("fraud_rate"),
                         "tp", "fp", "fn", m["precision"].alias("precision"), m["recall"].alias("recall"),
                         m["f1"].alias("f1"))


_VALID_WHERE = """amount IS NOT NULL AND amount >= 0
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL
  AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')"""

RULE_QUALITY_BY_TYPE_SQL = """
WITH v AS (
  SELECT type, isFraud,
         CASE WHEN type = 'TRANSFER' AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000 THEN 1 ELSE 0 END AS r
  FROM payments WHERE """ + _VALID_WHERE + """
), c AS (
  SELECT type, count(*) AS total, count(*) FILTER (WHERE isFraud = 1) AS frauds,
         count(*) FILTER (WHERE isFraud = 1 AND r = 1) AS tp,
         count(*) FILTER (WHERE isFraud = 0 AND r = 1) AS fp,
         count(*) FILTER (WHERE isFraud = 1 AND r = 0) AS fn
  FROM v GROUP BY type
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT type, total, frauds, CASE WHEN total = 0 THEN 0.0 ELSE frauds / total END AS fraud_rate,
       tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return confusion_counts(with_predictors(payments(spark, base)), PREDICTORS)


_PRED_SQL = """
WITH p AS (
  SELECT *, CASE WHEN type = 'TRANSFER' AND NOT isnan(CAST(CAST(amount AS VARCHAR) AS DOUBLE)) AND amount > 200000 THEN 1 ELSE 0 END AS rule,
            CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS drained
  FROM payments
), l AS (
  SELECT 'rule' AS predictor, isFraud AS y, rule AS p FROM p
  UNION ALL SELECT 'drained', isFraud, drained FROM p
), c AS (
  SELECT predictor,
         count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
  FROM l GROUP BY predictor
)"""
