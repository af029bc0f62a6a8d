"""Merging the alert store's files, and the stream jobs that replay and publish whole tables."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from payrisk.operators.monitoring import clean_prediction_log
from payrisk.sinks.alerts import AlertStore


@pytest.fixture(scope="module")
def alerts(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/alert_store.parquet")


def stored(store):
    return sorted(map(tuple, store.read().collect()))


def fragmented(spark, alerts, path, writes):
    store = AlertStore(path, spark, buckets=3)
    for part in range(writes):
        store.upsert(alerts.filter(F.pmod(F.xxhash64("transaction_id", F.when(F.col("transaction_id") == "unknown", F.col("alert_id"))), F.lit(writes)) == part))
    return store


def test_merged_files_hold_every_alert_once(spark, alerts, tmp_path):
    few, many = (fragmented(spark, alerts, str(tmp_path / str(n)), n) for n in (3, 12))
    before, early = stored(many), many.read()
    assert many.compact() > 3 and few.compact() > 0
    assert stored(many) == before == stored(few) == sorted(map(tuple, early.collect()))
    files = [store.located().select("file").distinct().count() for store in (few, many)]
    assert files[0] == files[1] <= 3
    assert many.compact() == 0 and all(path not in many._bucketed().inputFiles() for path in many.replaced())
    many.upsert(alerts)  # replayed after the merge
    assert stored(many) == before


def test_a_merge_that_stops_halfway_changes_nothing(spark, alerts, tmp_path, monkeypatch):
    store = fragmented(spark, alerts.limit(200), str(tmp_path / "store"), 4)
    before = stored(store)
    late = alerts.limit(1).withColumns({"transaction_id": F.lit("arrived meanwhile"), "alert_id": F.lit("a1")})
    create = spark.createDataFrame

    def stop(*given, **named):
        store.upsert(late)
        raise OSError("the disk is full")

    monkeypatch.setattr(spark, "createDataFrame", stop)
    with pytest.raises(OSError):
        store.compact()
    monkeypatch.setattr(spark, "createDataFrame", create)
    assert len(stored(store)) == len(before) + 1
    assert store.compact() > 0 and len(stored(store)) == len(before) + 1
    assert store.compact() == 0 and AlertStore(str(tmp_path / "none"), spark).compact() == 0


def test_log_times_keep_their_wall_clock(spark):
    times = ["2026-03-08 02:30:00", "2026-03-08 02:30:00.1234567", "2026-03-08T02:30:00", "2026-02-30 00:00:00", "", None]
    log = spark.createDataFrame([(t, 1, "TRANSFER", 1.0, 1, "Fraud", "") for t in times],
                                "logged_at string, step int, type string, amount double, prediction int, outcome string, confidence string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # this hour does not exist there on that day
    try:
        got = [r[0] for r in clean_prediction_log(log).select(F.col("logged_at").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.123456", None, None, None, None]
