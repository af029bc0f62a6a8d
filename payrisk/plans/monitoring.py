"""Monitoring jobs: telemetry rates and summaries, alert analytics, stream and prediction KPIs."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import ratio, severity
from payrisk.operators import monitoring as mo
from payrisk.operators.profile import histogram
from payrisk.plans.profiling import histogram_sql
from payrisk.plans.common import load
from payrisk.plans.messages import DECODED_SQL, messages
from payrisk.sinks.alerts import AlertStore
from payrisk.session import run_dir
from payrisk.sources import messages as msg
from payrisk.streaming.ingest import arrival_counts


def counter_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per-second rate of each counter over a trailing minute, allowing for resets."""
    return mo.counter_rate(load(spark, base, "metric_samples"))


COUNTER_RATE_SQL = """
WITH s AS (SELECT series, instance, ts, value, epoch_us(ts) AS t FROM metric_samples
           WHERE series LIKE '%\\_total' ESCAPE '\\' AND NOT isnan(value)),
i AS (SELECT *, CASE WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS inc
      FROM s WINDOW w AS (PARTITION BY series, instance ORDER BY t)),
r AS (SELECT *, sum(inc) OVER (PARTITION BY series, instance ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS si,
             min(t) OVER (PARTITION BY series, instance ORDER BY t RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS f
      FROM i)
SELECT series, instance, ts, coalesce(si, 0) / ((t - f) / 1000000.0) AS rate FROM r WHERE f < t
"""

GAUGES = ["batch_duration_seconds", "model_latency_seconds"]


def latency_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean and max batch duration and model latency per instance over the table's last 15 minutes."""
    return mo.gauge_summary(load(spark, base, "metric_samples"), GAUGES, 15)


LATENCY_SUMMARY_SQL = """
WITH t AS (SELECT max(ts) AS hi FROM metric_samples)
SELECT series, instance, count(*) AS samples, avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
       max(value) FILTER (WHERE NOT isnan(value)) AS max
FROM metric_samples, t
WHERE series IN ('batch_duration_seconds', 'model_latency_seconds') AND ts > hi - INTERVAL 15 MINUTE AND ts <= hi
GROUP BY series, instance
"""


def latency_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative request-latency histogram per endpoint, with count and sum."""
    return mo.latency_buckets(load(spark, base, "request_latency"))


LATENCY_BUCKETS_SQL = """
WITH b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                          'infinity'::DOUBLE]) AS le),
t AS (SELECT endpoint, count(*) AS count, sum(seconds) AS sum FROM request_latency GROUP BY endpoint)
SELECT t.endpoint, CAST(b.le AS DOUBLE) AS le,
       (SELECT count(*) FROM request_latency r WHERE r.endpoint = t.endpoint AND r.seconds <= b.le) AS bucket_count,
       t.count, t.sum
FROM t, b
"""


def batch_report(spark: SparkSession, base: str, trigger_ms: float = 5000.0) -> DataFrame:
    """Batches, rows, mean rows and times, throughput, errors and slow triggers over all batches."""
    return mo.batch_report(load(spark, base, "batch_progress"), trigger_ms)


BATCH_REPORT_SQL = """
SELECT count(*) AS batches, CAST(coalesce(sum(input_rows), 0) AS BIGINT) AS total_rows,
       coalesce(avg(input_rows), 0.0) AS mean_rows, coalesce(avg(process_ms), 0.0) AS mean_process_ms,
       coalesce(avg(trigger_ms), 0.0) AS mean_trigger_ms,
       CASE WHEN coalesce(sum(process_ms), 0) = 0 THEN 0.0 ELSE sum(input_rows) / (sum(process_ms) / 1000.0) END AS rows_per_sec,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS errors, count(*) FILTER (WHERE trigger_ms > 5000) AS over_trigger
FROM batch_progress
"""


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Consumer-group lag per 10-second bucket, summed over partitions."""
    return mo.consumer_lag(load(spark, base, "offset_snapshots"))


CONSUMER_LAG_SQL = """
SELECT group_id, topic, to_timestamp(floor(epoch_us(captured_at) / 10000000) * 10) AS bucket_start,
       count(*) AS partitions, CAST(sum(greatest(end_offset - coalesce(position, 0), 0)) AS BIGINT) AS lag
FROM offset_snapshots GROUP BY ALL
"""


def merged_alerts(spark: SparkSession, base: str) -> DataFrame:
    return mo.merge_alerts(load(spark, base, "alert_store"))


def alert_store_upsert(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Merges the stored alert documents into a store keyed on transaction id; returns the store.

    The store is a Parquet folder under ``store_dir`` (by default
    a new folder in the shared folder). Upserting the same documents again
    leaves it unchanged.
    """
    store = AlertStore(store_dir or run_dir(spark, "alert_store"))
    store.upsert(load(spark, base, "alert_store"))
    return store.read()


_ALERT_COLS = ["alert_id", "transaction_id", "event_time", "detection_time", "type", "amount", "oldbalanceOrg",
               "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "prediction", "anomaly_score", "severity"]

MERGED_ALERTS_SQL = f"""
SELECT {", ".join(_ALERT_COLS)}, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY detection_time, alert_id) AS rn, count(*) OVER (PARTITION BY k) AS copies
  FROM (SELECT *, CASE WHEN coalesce(transaction_id, 'unknown') = 'unknown' THEN '#' || alert_id ELSE transaction_id END AS k FROM alert_store))
WHERE rn = 1
"""

ALERT_STORE_UPSERT_SQL = MERGED_ALERTS_SQL


def alert_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Alerts, shares and high-risk counts by severity, by type, and in total."""
    return mo.severity_breakdown(merged_alerts(spark, base))


ALERT_BREAKDOWN_SQL = f"""
WITH a AS ({MERGED_ALERTS_SQL}),
d AS (SELECT 'all' AS dimension, 'all' AS value, severity FROM a
      UNION ALL SELECT 'severity', severity, severity FROM a
      UNION ALL SELECT 'type', type, severity FROM a),
g AS (SELECT dimension, value, count(*) AS alerts, count(*) FILTER (WHERE severity = 'HIGH') AS high_risk FROM d GROUP BY ALL)
SELECT dimension, value, alerts, alerts / sum(alerts) OVER (PARTITION BY dimension) AS share, high_risk FROM g
"""


def detection_time(c: str = "detection_time"):
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
                  F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def alert_trend(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per minute, hour and day of detection time."""
    return mo.time_buckets(merged_alerts(spark, base), detection_time())


ALERT_TREND_SQL = f"""
WITH a AS (SELECT TRY_CAST(detection_time AS TIMESTAMPTZ) AS t FROM ({MERGED_ALERTS_SQL})
           WHERE regexp_full_match(detection_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z'))
SELECT g.grain, date_trunc(g.grain, t) AS bucket_start, count(*) AS alerts
FROM a, (SELECT unnest(['minute', 'hour', 'day']) AS grain) g WHERE t IS NOT NULL GROUP BY ALL
"""


def executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Transactions, frauds detected, detection rate, mean model latency and throughput, in one row."""
    progress = load(spark, base, "batch_progress").agg(
        F.sum("input_rows").alias("_tx"), F.sum("alert_rows").alias("_al"), F.sum("rejected_rows").alias("_rej"),
        F.sum("process_ms").alias("_pm"), F.lit(1).alias("_k"))
    latency = (load(spark, base, "metric_samples")
               .filter((F.col("series") == "model_latency_seconds") & ~F.isnan("value"))
               .agg(F.avg("value").alias("mean_latency_s"), F.lit(1).alias("_k")))
    # Both sides are single aggregate rows.
    both = progress.join(F.broadcast(latency), "_k")
    tx = F.coalesce(F.col("_tx"), F.lit(0))
    al = F.coalesce(F.col("_al"), F.lit(0))
    return both.select(
        tx.cast("bigint").alias("transactions"), al.cast("bigint").alias("frauds_detected"),
        (F.lit(100.0) * ratio(al, tx - F.coalesce(F.col("_rej"), F.lit(0)))).alias("detection_rate"),
        "mean_latency_s", ratio(tx, F.col("_pm") / 1000.0).alias("throughput"))


EXECUTIVE_KPIS_SQL = """
WITH p AS (SELECT coalesce(sum(input_rows), 0) AS tx, coalesce(sum(alert_rows), 0) AS al,
                  coalesce(sum(rejected_rows), 0) AS rej, sum(process_ms) AS pm FROM batch_progress),
l AS (SELECT avg(value) AS mean_latency_s FROM metric_samples WHERE series = 'model_latency_seconds' AND NOT isnan(value))
SELECT CAST(tx AS BIGINT) AS transactions, CAST(al AS BIGINT) AS frauds_detected,
       CASE WHEN tx - rej = 0 THEN 0.0 ELSE 100.0 * al / (tx - rej) END AS detection_rate, mean_latency_s,
       CASE WHEN coalesce(pm, 0) = 0 THEN 0.0 ELSE tx / (pm / 1000.0) END AS throughput
FROM p, l
"""


def component_health(spark: SparkSession, base: str) -> DataFrame:
    """Latest status of each component per instance and whether the instance is all healthy."""
    return mo.latest_status(load(spark, base, "component_status"))


COMPONENT_HEALTH_SQL = """
WITH l AS (SELECT instance, name, max(last_check) AS last_check FROM component_status GROUP BY ALL),
h AS (SELECT l.instance, l.name, bool_and(s.healthy) AS healthy, l.last_check FROM l
      JOIN component_status s ON s.instance = l.instance AND s.name = l.name AND s.last_check = l.last_check GROUP BY ALL)
SELECT instance, name, healthy, last_check, bool_and(healthy) OVER (PARTITION BY instance) AS all_healthy FROM h
"""


def alert_label_match(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts against the stream's labels: real frauds among alerts and frauds with no alert."""
    decoded = msg.decode_messages(messages(spark, base), keep=["partition", "offset", "kafka_ts"])
    labels = (arrival_counts(decoded, carry=["isFraud"]).filter(F.col("isFraud").isNotNull())
              .select("transaction_id", "isFraud"))
    alerts = (merged_alerts(spark, base).filter(F.col("transaction_id") != "unknown")
              .select("transaction_id", F.lit(True).alias("_alert")))
    j = alerts.join(labels, "transaction_id", "full_outer")
    agg = j.agg(
        F.count_if(F.col("_alert")).alias("alerts"),
        F.count_if(F.col("_alert") & F.col("isFraud").isNotNull()).alias("matched"),
        F.count_if(F.col("_alert") & (F.col("isFraud") == 1)).alias("true_alerts"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
        F.count_if((F.col("isFraud") == 1) & F.col("_alert").isNull()).alias("missed"))
    return agg.select("alerts", "matched", "true_alerts", "frauds", "missed",
                      ratio(F.col("true_alerts"), F.col("matched")).alias("precision"),
                      ratio(F.col("true_alerts"), F.col("frauds")).alias("recall"))


ALERT_LABEL_MATCH_SQL = f"""
WITH d AS ({DECODED_SQL}),
f AS (SELECT transaction_id, arg_min(isFraud, (kafka_ts, partition, "offset")) AS isFraud
      FROM d WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
m AS (SELECT * FROM f WHERE isFraud IS NOT NULL),
a AS (SELECT DISTINCT transaction_id FROM ({MERGED_ALERTS_SQL}) WHERE transaction_id <> 'unknown'),
c AS (SELECT (SELECT count(*) FROM a) AS alerts,
             (SELECT count(*) FROM a JOIN m USING (transaction_id)) AS matched,
             (SELECT count(*) FROM a JOIN m USING (transaction_id) WHERE isFraud = 1) AS true_alerts,
             (SELECT count(*) FROM m WHERE isFraud = 1) AS frauds,
             (SELECT count(*) FROM m WHERE isFraud = 1 AND transaction_id NOT IN (SELECT transaction_id FROM a)) AS missed)
SELECT alerts, matched, true_alerts, frauds, missed,
       CASE WHEN matched = 0 THEN 0.0 ELSE true_alerts / matched END AS precision,
       CASE WHEN frauds = 0 THEN 0.0 ELSE true_alerts / frauds END AS recall
FROM c
"""


def alert_severity(spark: SparkSession, base: str, high: float = -0.8, medium: float = -0.4) -> DataFrame:
    """Each stored alert's grade from its score, and whether the stored grade agrees."""
    grade = severity("anomaly_score", high, medium)
    return load(spark, base, "alert_store").select(
        "alert_id", "anomaly_score", grade.alias("severity"),
        F.coalesce(grade == F.col("severity"), F.lit(False)).alias("matches_stored"))


ALERT_SEVERITY_SQL = """
SELECT alert_id, anomaly_score, g AS severity, coalesce(g = severity, false) AS matches_stored FROM (
  SELECT *, CASE WHEN anomaly_score < -0.8 THEN 'HIGH' WHEN anomaly_score < -0.4 THEN 'MEDIUM' ELSE 'LOW' END AS g
  FROM alert_store)
"""


def stream_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch progress with cumulative rows within its query and processing throughput."""
    return mo.batch_progress_running(load(spark, base, "batch_progress"))


STREAM_PROGRESS_SQL = """
SELECT run_id, batch_id, progress_ts, input_rows, process_ms,
       CAST(sum(input_rows) OVER (PARTITION BY query_id ORDER BY progress_ts, run_id, batch_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows,
       CASE WHEN process_ms > 0 THEN input_rows / (process_ms / 1000.0) END AS rows_per_sec
FROM batch_progress
"""


def stream_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per query: transactions, rejects, alerts, normals, writes, errors, fraud share and throughput."""
    return mo.stream_kpis(load(spark, base, "batch_progress"))


STREAM_KPIS_SQL = """
WITH a AS (SELECT query_id, count(*) AS batches, sum(input_rows) AS transactions, sum(rejected_rows) AS rejected,
                  sum(alert_rows) AS alerts, sum(alerts_written) AS writes, sum(error_count) AS errors,
                  (epoch_us(max(progress_ts)) - epoch_us(min(progress_ts))) / 1000000.0 AS elapsed_s
           FROM batch_progress GROUP BY query_id)
SELECT query_id, batches, CAST(transactions AS BIGINT) AS transactions, CAST(rejected AS BIGINT) AS rejected,
       CAST(alerts AS BIGINT) AS alerts, CAST(transactions - rejected - alerts AS BIGINT) AS normals,
       CAST(writes AS BIGINT) AS writes, CAST(errors AS BIGINT) AS errors,
       CASE WHEN transactions - rejected = 0 THEN 0.0 ELSE 100.0 * alerts / (transactions - rejected) END AS fraud_pct,
       elapsed_s, CASE WHEN elapsed_s = 0 THEN 0.0 ELSE transactions / elapsed_s END AS rows_per_sec
FROM a
"""


def prediction_log_clean(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log with a parsed time, a numeric confidence and a fraud flag."""
    return mo.clean_prediction_log(load(spark, base, "prediction_log"))


_CLEAN_LOG_SQL = """
SELECT CASE WHEN regexp_full_match(logged_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
            THEN TRY_CAST(logged_at AS TIMESTAMP) END AS logged_at, step, type, amount,
       CASE WHEN prediction IS NULL THEN NULL ELSE prediction = 1 END AS is_fraud,
       CASE WHEN regexp_full_match(regexp_replace(confidence, '^\\s+|\\s+$', '', 'g'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
            THEN TRY_CAST(regexp_replace(confidence, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS confidence
FROM prediction_log
"""


def prediction_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of fraud and legitimate predictions, and the mean confidence."""
    return mo.prediction_kpis(prediction_log_clean(spark, base))


PREDICTION_KPIS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud, count(*) FILTER (WHERE NOT is_fraud) AS legitimate,
       count(*) FILTER (WHERE is_fraud IS NULL) AS unknown,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) END AS fraud_pct,
       avg(confidence) AS mean_confidence
FROM ({_CLEAN_LOG_SQL})
"""


def prediction_trend(spark: SparkSession, base: str) -> DataFrame:
    """Predictions per minute of the log's wall-clock time."""
    clean = prediction_log_clean(spark, base)
    return (clean.filter(F.col("logged_at").isNotNull())
                 .groupBy(F.date_trunc("minute", "logged_at").cast("timestamp_ntz").alias("minute"))
                 .agg(F.count(F.lit(1)).alias("predictions")))


PREDICTION_TREND_SQL = f"""
SELECT date_trunc('minute', logged_at) AS minute, count(*) AS predictions
FROM ({_CLEAN_LOG_SQL}) WHERE logged_at IS NOT NULL GROUP BY 1
"""


def confidence_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width bins of prediction confidence."""
    return histogram(prediction_log_clean(spark, base), "confidence", 10)


CONFIDENCE_HISTOGRAM_SQL = histogram_sql(f"({_CLEAN_LOG_SQL})", "confidence", 10)
