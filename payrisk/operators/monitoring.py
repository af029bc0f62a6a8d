"""Monitoring analytics over telemetry tables: counters, gauges, histograms, batches, lag, health.

Time-series windows are partitioned by series and instance: a series grows
with its scrape interval and time span, not with the size of the fleet, so
no window task holds more than one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import is_number, ratio

# Default latency histogram bounds in seconds, as a metrics client library uses them; +Inf closes the list.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]

_MICROS = 1_000_000


def micros(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def counter_rate(samples: DataFrame, window_s: int = 60) -> DataFrame:
    """Per-second rate of each ``*_total`` counter over a trailing window, allowing for resets.

    The increase at a sample is ``v - prev`` or ``v`` after a reset (a drop).
    A sample gets a rate when an earlier sample lies within ``window_s``
    before it: the increases in (ts - w, ts] over the time since the earliest
    sample in [ts - w, ts]. NaN samples are skipped.
    """
    s = (samples.filter(F.col("series").endswith("_total") & is_number("value"))
                .select("series", "instance", "ts", "value", micros("ts").alias("_t")))
    key = Window.partitionBy("series", "instance").orderBy("_t")
    prev = F.lag("value").over(key)
    s = s.withColumn("_inc", F.when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev))
    w = window_s * _MICROS
    inc_win = Window.partitionBy("series", "instance").orderBy("_t").rangeBetween(-w + 1, 0)
    span_win = Window.partitionBy("series", "instance").orderBy("_t").rangeBetween(-w, 0)
    s = s.withColumns({"_sum": F.sum("_inc").over(inc_win), "_first": F.min("_t").over(span_win)})
    return (s.filter(F.col("_first") < F.col("_t"))
             .select("series", "instance", "ts",
                     (F.coalesce(F.col("_sum"), F.lit(0.0)) / ((F.col("_t") - F.col("_first")) / F.lit(float(_MICROS))))
                     .alias("rate")))


def gauge_summary(samples: DataFrame, series: list[str], minutes: int = 15) -> DataFrame:
    """samples, mean and max of non-NaN values per (series, instance) in the last ``minutes`` of the table."""
    latest = samples.agg(F.max("ts")).first()[0]
    if latest is None:
        return samples.select("series", "instance").limit(0).withColumns(
            {"samples": F.lit(0).cast("bigint"), "mean": F.lit(None).cast("double"), "max": F.lit(None).cast("double")})
    end = F.lit(latest).cast("timestamp")
    start = end - F.expr(f"INTERVAL {minutes} MINUTES")
    recent = samples.filter(F.col("series").isin(*series) & (F.col("ts") > start) & (F.col("ts") <= end))
    v = F.when(~F.isnan("value"), F.col("value"))
    return recent.groupBy("series", "instance").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(v).alias("mean"), F.max(v).alias("max"))


def latency_buckets(observations: DataFrame, key: str = "endpoint", bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative histogram per ``key``: count at or below each bound, total count and sum."""
    agg = observations.groupBy(key).agg(
        *[F.count_if(F.col("seconds") <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)],
        F.count(F.lit(1)).alias("count"), F.sum("seconds").alias("sum"))
    return agg.select(key, F.inline(F.array(*[
        F.struct(F.lit(b).cast("double").alias("le"), F.col(f"_b{i}").alias("bucket_count"))
        for i, b in enumerate(bounds)])), "count", "sum")


def batch_report(progress: DataFrame, trigger_ms: float = 5000.0) -> DataFrame:
    """One row over all batches: counts, rows, mean times, throughput, errors; zeros when empty."""
    agg = progress.agg(
        F.count(F.lit(1)).alias("batches"), F.sum("input_rows").alias("_rows"), F.avg("input_rows").alias("_mr"),
        F.avg("process_ms").alias("_mp"), F.avg("trigger_ms").alias("_mt"), F.sum("process_ms").alias("_sp"),
        F.sum("error_count").alias("_err"), F.count_if(F.col("trigger_ms") > F.lit(trigger_ms)).alias("over_trigger"))
    zero = F.lit(0.0)
    return agg.select(
        "batches", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("_mr", zero).alias("mean_rows"), F.coalesce("_mp", zero).alias("mean_process_ms"),
        F.coalesce("_mt", zero).alias("mean_trigger_ms"),
        ratio(F.coalesce("_rows", F.lit(0)), F.col("_sp") / 1000.0).alias("rows_per_sec"),
        F.coalesce("_err", F.lit(0)).cast("bigint").alias("errors"), "over_trigger")


def consumer_lag(snapshots: DataFrame, bucket_s: int = 10) -> DataFrame:
    """Lag per (group, topic, time bucket), summed over partitions, never negative.

    A partition without a committed position has consumed nothing, so its lag
    is its end offset.
    """
    bucket = F.timestamp_seconds(F.floor(micros("captured_at") / F.lit(bucket_s * _MICROS)) * F.lit(bucket_s))
    lag = F.greatest(F.col("end_offset") - F.coalesce(F.col("position"), F.lit(0)), F.lit(0))
    return (snapshots.groupBy("group_id", "topic", bucket.alias("bucket_start"))
                     .agg(F.count(F.lit(1)).alias("partitions"), F.sum(lag).cast("bigint").alias("lag")))


def alert_key() -> Column:
    """What makes alerts one: the transaction id or, where it is null or ``unknown``, the document's own id."""
    missing = F.col("transaction_id").isNull() | (F.col("transaction_id") == "unknown")
    return F.when(missing, F.concat(F.lit("\u0000"), F.col("alert_id"))).otherwise(F.col("transaction_id"))


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """One document per transaction: the earliest detection (ties: smallest alert_id), with copies.

    Documents without a real transaction id stand alone. Each alert is one
    hash-aggregate group, so no task holds more than one transaction's copies;
    the catch-all id is keyed by document instead, so it cannot become a hot key.
    """
    cols = alerts.columns
    first = F.min(F.struct("detection_time", "alert_id", *[c for c in cols if c not in ("detection_time", "alert_id")]))
    return (alerts.groupBy(alert_key().alias("_k")).agg(first.alias("_d"), F.count(F.lit(1)).alias("copies"))
                  .select(*[F.col(f"_d.{c}").alias(c) for c in cols], "copies"))


def severity_breakdown(alerts: DataFrame) -> DataFrame:
    """(dimension, value, alerts, share, high_risk) by severity, by type, and the totals."""
    high = F.count_if(F.col("severity") == "HIGH").alias("high_risk")
    n = F.count(F.lit(1)).alias("alerts")
    parts = alerts.select("severity", F.inline(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("severity").alias("dimension"), F.col("severity").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value"))))).groupBy("dimension", "value").agg(n, high)
    total = Window.partitionBy("dimension")
    # Windows over the few result rows only.
    return parts.withColumn("share", ratio(F.col("alerts"), F.sum("alerts").over(total))).select(
        "dimension", "value", "alerts", "share", "high_risk")


GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def utc_floor(ts: Column, seconds: int) -> Column:
    """The time truncated to a multiple of ``seconds`` since the epoch: UTC-aligned in any session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def time_buckets(df: DataFrame, ts: Column, grains: list[str] = ("minute", "hour", "day")) -> DataFrame:
    """(grain, bucket_start, alerts): rows per UTC-truncated time for each grain, non-empty buckets only."""
    exploded = df.select(ts.alias("_ts")).filter(F.col("_ts").isNotNull()).select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("grain"), utc_floor(F.col("_ts"), GRAIN_SECONDS[g]).alias("bucket_start"))
        for g in grains])))
    return exploded.groupBy("grain", "bucket_start").agg(F.count(F.lit(1)).alias("alerts"))


def latest_status(status: DataFrame) -> DataFrame:
    """Latest check per (instance, name); a tie at the latest instant is healthy only if all agree."""
    latest = status.groupBy("instance", "name").agg(
        F.min(F.struct((-F.col("last_check")).alias("_neg"), F.col("healthy").alias("healthy"))).alias("_l"))
    per_instance = Window.partitionBy("instance")
    return latest.select("instance", "name", F.col("_l.healthy").alias("healthy"),
                         (-F.col("_l._neg")).alias("last_check")) \
                 .withColumn("all_healthy", F.bool_and("healthy").over(per_instance))


def batch_progress_running(progress: DataFrame) -> DataFrame:
    """Per batch: cumulative rows within its query and rows per second of processing."""
    order = Window.partitionBy("query_id").orderBy("progress_ts", "run_id", "batch_id") \
                  .rowsBetween(Window.unboundedPreceding, 0)
    rps = F.when(F.col("process_ms") > 0, F.col("input_rows") / (F.col("process_ms") / 1000.0))
    return progress.select("run_id", "batch_id", "progress_ts", "input_rows", "process_ms",
                           F.sum("input_rows").over(order).cast("bigint").alias("cumulative_rows"),
                           rps.alias("rows_per_sec"))


def stream_kpis(progress: DataFrame) -> DataFrame:
    """Per query: totals of batches, rows, rejects, alerts, normals, writes and errors, with rates."""
    agg = progress.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("input_rows").alias("transactions"),
        F.sum("rejected_rows").alias("rejected"), F.sum("alert_rows").alias("alerts"),
        F.sum("alerts_written").alias("writes"), F.sum("error_count").alias("errors"),
        ((micros(F.max("progress_ts")) - micros(F.min("progress_ts"))) / F.lit(float(_MICROS))).alias("elapsed_s"))
    scored = F.col("transactions") - F.col("rejected")
    return agg.select(
        "query_id", "batches", "transactions", "rejected", "alerts",
        (scored - F.col("alerts")).alias("normals"), "writes", "errors",
        (F.lit(100.0) * ratio(F.col("alerts"), scored)).alias("fraud_pct"), "elapsed_s",
        ratio(F.col("transactions"), F.col("elapsed_s")).alias("rows_per_sec"))


# 'YYYY-MM-DD HH:MM:SS' with an optional fraction; digits past the sixth are dropped.
LOG_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_prediction_log(log: DataFrame) -> DataFrame:
    """row_no, logged_at (wall clock, no zone), step, type, amount, is_fraud and numeric confidence."""
    t = F.col("logged_at")
    logged = F.when(t.rlike(LOG_TIME), t.try_cast("timestamp_ntz"))
    conf = strip_space(F.col("confidence"))
    return log.select(
        F.monotonically_increasing_id().alias("row_no"), logged.alias("logged_at"), "step", "type", "amount",
        F.when(F.col("prediction").isNotNull(), F.col("prediction") == 1).alias("is_fraud"),
        F.when(conf.rlike(DECIMAL_TEXT), conf.try_cast("double")).alias("confidence"))


def prediction_kpis(clean: DataFrame) -> DataFrame:
    """total, fraud, legitimate, unknown, fraud_pct and mean confidence over the cleaned log."""
    return clean.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_fraud")).alias("fraud"),
        F.count_if(~F.col("is_fraud")).alias("legitimate"), F.count_if(F.col("is_fraud").isNull()).alias("unknown"),
        F.avg("confidence").alias("mean_confidence"),
    ).select("total", "fraud", "legitimate", "unknown",
             (F.lit(100.0) * ratio(F.col("fraud"), F.col("total"))).alias("fraud_pct"), "mean_confidence")
