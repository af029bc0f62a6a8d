"""Jobs on the history of accounts, with DuckDB SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import histories
from payrisk.plans.common import nn_sql, payments


def receiver_history_features(spark: SparkSession, base: str) -> DataFrame:
    """How soon each payment follows its receiver's previous one, and how large it is for that receiver."""
    return histories.receiver_history(payments(spark, base))


RECEIVER_HISTORY_FEATURES_SQL = f"""
WITH p AS (SELECT seq, step, nameDest, {nn_sql('amount')} AS amount
           FROM payments WHERE step IS NOT NULL AND nameDest IS NOT NULL),
h AS (SELECT seq, amount, CAST(step - lag(step) OVER (PARTITION BY nameDest ORDER BY step, seq) AS INTEGER) AS time_delta,
             avg(amount) OVER (PARTITION BY nameDest ORDER BY step, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean
      FROM p)
SELECT seq, time_delta, CASE WHEN mean <> 0 THEN amount / mean END AS volume_ratio FROM h
"""


def mule_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that receive transfers, and how soon and how much of it they cash out."""
    return histories.cash_out_after_transfer(payments(spark, base))


MULE_ACCOUNTS_SQL = f"""
WITH p AS (SELECT *, {nn_sql('amount')} AS a FROM payments WHERE step IS NOT NULL),
t AS (SELECT nameDest AS account, seq, step, a, isFraud FROM p WHERE type = 'TRANSFER' AND nameDest IS NOT NULL),
c AS (SELECT nameOrig AS account, seq, step, a FROM p WHERE type = 'CASH_OUT'),
o AS (SELECT c.account, c.seq, any_value(c.a) AS a, min(c.step - t.step) AS gap
      FROM c JOIN t ON c.account = t.account AND (t.step < c.step OR t.step = c.step AND t.seq < c.seq)
      GROUP BY c.account, c.seq),
i AS (SELECT account, count(*) AS transfers, coalesce(sum(a), 0) AS received, count(*) FILTER (isFraud = 1) AS fraud_transfers
      FROM t GROUP BY account),
s AS (SELECT account, count(*) AS cash_outs, coalesce(sum(a), 0) AS cashed_out, min(gap) AS shortest_gap FROM o GROUP BY account)
SELECT i.*, coalesce(cash_outs, 0) AS cash_outs, coalesce(cashed_out, 0) AS cashed_out, CAST(shortest_gap AS INTEGER) AS shortest_gap
FROM i LEFT JOIN s USING (account)
"""
