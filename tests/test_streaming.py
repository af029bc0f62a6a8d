"""Streams equal batches, restarts lose and repeat nothing, and alert upserts are idempotent."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from payrisk.operators import iforest as ifo
from payrisk.schema import ALERT_SCHEMA, MESSAGE_SCHEMA
from payrisk.sinks.alerts import AlertStore
from payrisk.sources import messages as msg
from payrisk.streaming import ingest, scoring


def test_ingest_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    m = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    folder = str(tmp_path / "topic")
    topic = os.path.join(folder, "payment_messages.parquet")
    out = str(tmp_path / "ingest")
    # The first run sees two files and stops; a third file arrives; the second run resumes from the checkpoint.
    for i in range(2):
        m.filter(F.col("offset") % 3 == i).coalesce(1).write.mode("append").parquet(topic)
    ingest.run_ingest(ingest.file_message_stream(spark, folder, "payment_messages", 1), out)
    m.filter(F.col("offset") % 3 == 2).coalesce(1).write.mode("append").parquet(topic)
    ingest.run_ingest(ingest.file_message_stream(spark, folder, "payment_messages", 1), out)
    decoded = spark.read.parquet(os.path.join(out, "decoded")).select(*ingest.INGESTED_COLUMNS)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    batch = msg.decode_messages(m)
    assert decoded.count() + quarantine.count() == m.count()
    expected = batch.filter("parse_ok").select(*ingest.INGESTED_COLUMNS)
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_alert_store_upsert_is_idempotent(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "alert_store.parquet"))
    store = AlertStore(str(tmp_path / "alerts"), spark)
    store.upsert(docs)
    first = store.read()
    store.upsert(docs)  # a replayed batch
    again = store.read()
    assert first.exceptAll(again).count() == 0 and again.count() == first.count()
    assert again.agg(F.sum("copies")).first()[0] == docs.count()


def test_stream_alerts_equal_batch_scoring_across_restart(spark, sf001, tmp_path):
    m = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    folder = str(tmp_path / "topic")
    topic = os.path.join(folder, "payment_messages.parquet")
    decoded = msg.decode_messages(m, keep=["partition", "offset", "kafka_ts"])
    train = decoded.filter(F.col("amount").isNotNull()).select(
        F.monotonically_increasing_id().alias("seq"),
        *[F.col(c).cast("double").alias(f"scaled_{c}") for c in ["step", "amount"]])
    from payrisk.operators.features import Scaler
    scaler = Scaler(["step", "amount"], [0.0, 0.0], [1.0, 1.0])
    forest = ifo.fit_forest(train.dropna(), ["scaled_step", "scaled_amount"], ifo.ForestParams(20, "auto", 1.0, 0.01, 1))
    out = str(tmp_path / "scoring")
    # Two files, a stop, one more file, a restart from the checkpoint.
    for i in range(2):
        m.filter(F.col("offset") % 3 == i).coalesce(1).write.mode("append").parquet(topic)
    scoring.run_scoring(ingest.file_message_stream(spark, folder, "payment_messages", 1), forest, scaler, out)
    m.filter(F.col("offset") % 3 == 2).coalesce(1).write.mode("append").parquet(topic)
    scoring.run_scoring(ingest.file_message_stream(spark, folder, "payment_messages", 1), forest, scaler, out)
    streamed = scoring.alerts(spark, out)
    batch = scoring.alert_documents(scoring.score_messages(decoded, forest, scaler))
    want = batch.select("transaction_id").distinct()
    got = streamed.select("transaction_id")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    progress = scoring.progress(spark, out)
    assert progress.agg(F.sum("input_rows")).first()[0] == m.count()
    # Replaying everything into the same store adds no alert.
    store = AlertStore(os.path.join(out, "alerts"), spark)
    before = store.read().count()
    store.upsert(batch.withColumn("detection_time", F.lit("2099-01-01T00:00:00Z")))
    assert store.read().count() == before


def test_batch_counters_survive_replays_and_failures(spark, sf001, tmp_path, monkeypatch):
    from payrisk.operators.features import Scaler
    from payrisk.plans import monitoring
    m = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet")).limit(600)
    decoded = msg.decode_messages(m)
    train = decoded.filter(F.col("amount").isNotNull()).select(
        F.monotonically_increasing_id().alias("seq"), F.col("amount").alias("scaled_amount"))
    forest = ifo.fit_forest(train, ["scaled_amount"], ifo.ForestParams(10, "auto", 1.0, 0.1, 1))
    out = str(tmp_path / "scoring")
    scorer = scoring.StreamScorer(forest, Scaler(["amount"], [0.0], [1.0]), out)
    halves = [m.filter(F.col("offset") % 2 == half) for half in range(2)]
    merge = AlertStore.merge
    monkeypatch.setattr(AlertStore, "merge", lambda *given: (_ for _ in ()).throw(OSError("the disk is full")))
    with pytest.raises(OSError):
        scorer(halves[0], 0)
    monkeypatch.setattr(AlertStore, "merge", merge)
    for half, rows in enumerate(halves):
        scorer(rows, half)

    def counted():
        return sorted(scoring.progress(spark, out).select(
            "batch_id", "input_rows", "rejected_rows", "alert_rows", "alerts_written", "error_count").collect())

    first = counted()
    scorer(halves[1], 1)  # the last batch again, as after a restart
    scorer(halves[0], 2)  # replayed messages in a batch of their own
    again = counted()
    assert again[:2] == first and again[2].alert_rows == 0
    assert [r.error_count for r in again] == [1, 0, 0]
    assert sum(r.input_rows for r in first) == m.count()
    assert sum(r.alerts_written for r in again) == sum(r.alert_rows for r in again) == scoring.alerts(spark, out).count() > 0
    assert monitoring.stream_kpis(spark, out).count() == 1


def test_progress_recorder_counts_every_row(spark, sf001, tmp_path):
    from payrisk.operators.monitoring import batch_progress_running
    from payrisk.streaming.progress import record_progress
    m = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    folder = str(tmp_path / "topic")
    topic = os.path.join(folder, "payment_messages.parquet")
    for i in range(3):
        m.filter(F.col("offset") % 3 == i).coalesce(1).write.mode("append").parquet(topic)
    recorder = record_progress(spark)
    try:
        q = ingest.run_ingest(ingest.file_message_stream(spark, folder, "payment_messages", 1), str(tmp_path / "out"))
        assert recorder.wait_for(q)
    finally:
        spark.streams.removeListener(recorder)
    table = recorder.table(spark)
    assert table.agg(F.sum("input_rows")).first()[0] == m.count()
    running = batch_progress_running(table).agg(F.max("cumulative_rows")).first()[0]
    assert running == m.count()


def test_store_survives_a_batch_without_alerts(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "alert_store.parquet"))
    store = AlertStore(str(tmp_path / "alerts"), spark)
    assert store.upsert(docs.limit(0)) == 0 and store.read().count() == 0
    assert store.upsert(docs) == store.read().count() > 0 and store.upsert(docs) == 0


def test_store_holds_one_alert_per_transaction(spark, tmp_path):
    store = AlertStore(str(tmp_path / "alerts"), spark)

    def documents(*rows):  # made-up alerts: (alert_id, transaction_id, detection_time)
        return spark.createDataFrame([(a, t, None, d, "TRANSFER", 1.0, 1.0, 0.0, 0.0, 1.0, 1, -0.5, "MEDIUM")
                                      for a, t, d in rows], ALERT_SCHEMA)

    assert store.upsert(documents(("a", "t1", "10:02"), ("b", "t1", "10:01"), ("c", None, "10:01"), ("d", None, "10:01"),
                                  ("e", "unknown", "10:01"))) == 4
    assert store.upsert(documents(("f", "t1", "10:03"), ("g", "t2", "10:03"), ("c", None, "10:04"), ("h", None, "10:04"))) == 2
    assert {(r["alert_id"], r["transaction_id"], r["copies"]) for r in store.read().collect()} == {
        ("b", "t1", 2), ("c", None, 1), ("d", None, 1), ("e", "unknown", 1), ("g", "t2", 1), ("h", None, 1)}


def test_folder_table_behind_a_uri_is_read(spark, sf001, tmp_path):
    m = spark.read.parquet(os.path.join(sf001, "payment_messages.parquet"))
    m.repartition(3).write.parquet(str(tmp_path / "payment_messages.parquet"))
    out = str(tmp_path / "out")
    ingest.run_ingest(ingest.file_message_stream(spark, f"file://{tmp_path}", "payment_messages"), out)
    landed = sum(spark.read.parquet(os.path.join(out, part)).count() for part in ("decoded", "quarantine"))
    assert landed == m.count()


def test_only_one_whole_object_decodes(spark):
    # Payloads made up for this test.
    payloads = ['{"amount": 1.5}', '{"amount": "NaN"}', '{"amount": 1.5} trailing', '{"amount": 1}{"amount": 2}',
                '{"amount": 1}, {"amount": 2}', '[{"amount": 1}]', "", ' {"amount": 2, "type": "PAYMENT"}\n']
    frame = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(payloads)], "offset long, value binary")
    got = {r.offset: (r.parse_ok, r.amount) for r in msg.decode_messages(frame, keep=["offset"]).collect()}
    assert got == {0: (True, 1.5), 1: (True, None), **{i: (False, None) for i in range(2, 7)}, 7: (True, 2.0)}


def test_watermark_drops_late_events(spark, tmp_path):
    folder = str(tmp_path / "topic")
    # Made-up events: the third batch brings one for a minute that the second has closed. Spark judges lateness
    # by the watermark that the batch before started with, so an event in the second batch would still count.
    batches = [["12:00:05", "12:06:00"], ["12:06:10"], ["12:00:10", "12:09:00"]]
    for number, times in enumerate(batches):
        rows = [("payments", 0, 10 * number + place, None, bytearray(f'{{"timestamp": "2026-01-05T{time}Z"}}', "utf-8"))
                for place, time in enumerate(times)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "payment_messages.parquet"))
    out = str(tmp_path / "counts")
    ingest.run_watermarked_counts(ingest.file_message_stream(spark, folder, "payment_messages", 1), out)
    got = spark.read.parquet(os.path.join(out, "minute_counts")).select(
        F.date_format("window_start", "HH:mm").alias("minute"), "rows").collect()
    # The minute of the latest event stays open until the watermark passes its end.
    assert {(r["minute"], r["rows"]) for r in got} == {("12:00", 1), ("12:06", 2)}
