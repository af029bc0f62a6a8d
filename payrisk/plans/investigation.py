"""Jobs for investigators: fraud rings, cases of alerts by account, and drift of the live stream; with DuckDB SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import nan_to_null, severity
from payrisk.operators import drift
from payrisk.operators import quality as qa
from payrisk.operators.components import connected_components
from payrisk.plans.common import nn_sql, payments
from payrisk.plans.messages import DECODED_SQL, messages
from payrisk.plans.monitoring import MERGED_ALERTS_SQL, merged_alerts
from payrisk.plans.preparation import DEDUPE_PAYMENTS_SQL
from payrisk.schema import BALANCE_COLUMNS, TRANSACTION_TYPES
from payrisk.session import written
from payrisk.sources import messages as msg
from payrisk.streaming.ingest import arrival_counts

AMOUNTS = ["amount", *BALANCE_COLUMNS]


def fraud_rings(spark: SparkSession, base: str) -> DataFrame:
    """Frauds that share an account, directly or through other frauds, as rings named by their smallest ``seq``.

    Each fraud is linked with the first fraud of each of its accounts only, so a busy account adds one link a fraud.
    """
    frauds = written(qa.dedupe_records(payments(spark, base)).filter(F.col("isFraud") == 1).select(
        "seq", "step", "amount", "nameOrig", "nameDest"), "frauds")
    used = frauds.select("seq", F.explode(F.array_distinct(F.array("nameOrig", "nameDest"))).alias("account")).dropna()
    accounts = written(used.groupBy("account").agg(F.min("seq").alias("first")), "accounts")
    roots = connected_components(used.join(accounts, "account").select(F.col("seq").alias("a"), F.col("first").alias("b")))

    def in_rings(rows: DataFrame, seq: str) -> DataFrame:
        return rows.join(roots, F.col(seq) == F.col("node"), "left").withColumn("ring", F.coalesce("root", seq))

    members = in_rings(accounts, "first").groupBy("ring").agg(F.count(F.lit(1)).alias("accounts"))
    totals = in_rings(frauds, "seq").groupBy("ring").agg(
        F.count(F.lit(1)).alias("frauds"), F.coalesce(F.sum(nan_to_null("amount")), F.lit(0.0)).alias("amount"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step"))
    return totals.join(members, "ring", "left").select(
        "ring", "frauds", F.coalesce("accounts", F.lit(0)).alias("accounts"), "amount", "first_step", "last_step")


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE f AS (SELECT * FROM payments WHERE isFraud = 1 AND seq IN (SELECT seq FROM ({DEDUPE_PAYMENTS_SQL}))),
u AS (SELECT seq, nameOrig AS account FROM f WHERE nameOrig IS NOT NULL UNION SELECT seq, nameDest FROM f WHERE nameDest IS NOT NULL),
l AS (SELECT DISTINCT a.seq AS x, b.seq AS y FROM u a JOIN u b USING (account)),
r AS (SELECT seq, seq AS other FROM f UNION SELECT l.y, r.other FROM r JOIN l ON l.x = r.seq),
m AS (SELECT seq, min(other) AS ring FROM r GROUP BY seq),
a AS (SELECT ring, count(DISTINCT account) AS accounts FROM u JOIN m USING (seq) GROUP BY ring)
SELECT ring, count(*) AS frauds, coalesce(any_value(accounts), 0) AS accounts, coalesce(sum({nn_sql('amount')}), 0) AS amount,
       min(step) AS first_step, max(step) AS last_step
FROM f JOIN m USING (seq) LEFT JOIN a USING (ring) GROUP BY ring
"""


def alert_cases(spark: SparkSession, base: str) -> DataFrame:
    """The alerts on each receiving account as one case, with what the account received before."""
    decoded = msg.decode_messages(messages(spark, base), keep=["partition", "offset", "kafka_ts"])
    receivers = arrival_counts(decoded, carry=["nameDest"]).select("transaction_id", F.col("nameDest").alias("account")).dropna()
    alerts = merged_alerts(spark, base).filter(F.col("transaction_id") != "unknown").join(receivers, "transaction_id")

    def total(column: str):
        return F.coalesce(F.sum(nan_to_null(column)), F.lit(0.0))

    cases = written(alerts.groupBy("account").agg(
        F.count(F.lit(1)).alias("alerts"), total("amount").alias("alerted_amount"), F.min(nan_to_null("anomaly_score")).alias("lowest_score"),
        F.min("detection_time").alias("first_alert"), F.max("detection_time").alias("last_alert")), "cases")
    past = payments(spark, base).withColumnRenamed("nameDest", "account").join(cases.select("account"), "account", "left_semi").groupBy("account").agg(
        F.count(F.lit(1)).alias("past_payments"), F.count_if(F.col("isFraud") == 1).alias("past_frauds"), total("amount").alias("past_received"))
    grade = F.when(F.col("lowest_score").isNotNull(), severity("lowest_score", -0.8, -0.4))
    return cases.join(past, "account", "left").select(
        "account", "alerts", "alerted_amount", "lowest_score", grade.alias("severity"), "first_alert", "last_alert",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("past_payments", "past_frauds")], F.coalesce("past_received", F.lit(0.0)).alias("past_received"))


ALERT_CASES_SQL = f"""
WITH d AS ({DECODED_SQL}),
w AS (SELECT transaction_id, first(nameDest ORDER BY kafka_ts, partition, "offset") AS account FROM d WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
c AS (SELECT account, count(*) AS alerts, coalesce(sum({nn_sql('amount')}), 0) AS alerted_amount, min({nn_sql('anomaly_score')}) AS lowest_score,
             min(detection_time) AS first_alert, max(detection_time) AS last_alert
      FROM ({MERGED_ALERTS_SQL}) JOIN w USING (transaction_id) WHERE transaction_id <> 'unknown' AND account IS NOT NULL GROUP BY account),
p AS (SELECT nameDest AS account, count(*) AS n, count(*) FILTER (isFraud = 1) AS f, sum({nn_sql('amount')}) AS a FROM payments GROUP BY nameDest)
SELECT account, alerts, alerted_amount, lowest_score,
       CASE WHEN lowest_score < -0.8 THEN 'HIGH' WHEN lowest_score < -0.4 THEN 'MEDIUM' WHEN lowest_score IS NOT NULL THEN 'LOW' END AS severity,
       first_alert, last_alert, coalesce(n, 0) AS past_payments, coalesce(f, 0) AS past_frauds, coalesce(a, 0) AS past_received
FROM c LEFT JOIN p USING (account)
"""


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each day of the live stream is from the payments that the models learnt from, feature by feature."""
    past = written(qa.scorable(payments(spark, base)).select("type", *AMOUNTS), "past")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("kafka_ts") / 86400).cast("int"))
    decoded = msg.decode_messages(messages(spark, base), keep=["partition", "offset", "kafka_ts"]).withColumn("day", day)
    live = written(qa.scorable(arrival_counts(decoded, carry=["day", "step", "type", *AMOUNTS])).select("day", "type", *AMOUNTS), "live")
    return drift.number_drift(past, live, AMOUNTS).unionByName(drift.category_drift(past, live, "type"))


def _drift_sql() -> str:
    """DuckDB SQL of :func:`feature_drift`: both distributions at every value of either table."""
    usable = " AND ".join([f"{nn_sql(c)} IS NOT NULL" for c in ("step", *AMOUNTS)] + [
        "amount >= 0", "type IN (" + ", ".join(f"'{t}'" for t in TRANSACTION_TYPES) + ")"])

    def values(day: str, source: str) -> str:
        return " UNION ALL ".join(f"SELECT {day} AS day, '{c}' AS feature, CAST({c} AS DOUBLE) AS v, NULL AS t FROM {source}" for c in AMOUNTS
                                  ) + f" UNION ALL SELECT {day}, 'type', NULL, type FROM {source}"

    return f"""
WITH d AS ({DECODED_SQL}),
k AS (SELECT * FROM d WHERE transaction_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, partition, "offset") = 1),
l AS (SELECT *, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM k WHERE {usable}),
p AS (SELECT * FROM payments WHERE {usable}),
g AS (SELECT day, feature, v, t, count(*) AS n FROM ({values('CAST(NULL AS DATE)', 'p')} UNION ALL {values('day', 'l')}) GROUP BY ALL),
x AS (SELECT s.day, feature, v, t, sum(CASE WHEN g.day IS NULL THEN n ELSE 0 END) AS past, sum(CASE WHEN g.day = s.day THEN n ELSE 0 END) AS live
      FROM g, (SELECT DISTINCT day FROM l) s GROUP BY ALL),
c AS (SELECT *, sum(past) OVER w AS cp, sum(live) OVER w AS cl, sum(past) OVER a AS tp, sum(live) OVER a AS tl
      FROM x WINDOW w AS (PARTITION BY day, feature ORDER BY v), a AS (PARTITION BY day, feature))
SELECT day, feature, CAST(any_value(tl) AS BIGINT) AS live_rows,
       CASE WHEN any_value(tp) = 0 THEN NULL WHEN feature = 'type' THEN sum(abs(past / tp - live / tl)) / 2 ELSE max(abs(cp / tp - cl / tl)) END AS distance
FROM c GROUP BY day, feature
"""


FEATURE_DRIFT_SQL = _drift_sql()
