"""Structured Streaming jobs over the message topic.

The topic is read with a declared schema, either from a broker (``kafka``
source) or from landed Parquet files (file source, for replays and tests).
Every transform applied here is the same function the batch jobs use, so a
stream and a batch over the same messages give the same rows.

Sinks are written with ``foreachBatch`` into one folder per batch id with
overwrite, so a batch that is replayed after a restart replaces its own
output instead of adding to it: together with the checkpoint this gives
exactly-once output.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.schema import MESSAGE_SCHEMA
from payrisk.sinks.models import list_dir
from payrisk.sources import messages as msg

INGESTED_COLUMNS = ["partition", "offset"] + msg.EVENT_FIELDS + ["event_time"]
QUARANTINE_COLUMNS = ["partition", "offset", "payload"]
CHAINED_STATE = "spark.sql.streaming.statefulOperator.allowMultiple"


def file_message_stream(spark: SparkSession, folder: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet`` (or a folder of such files) as a message stream.

    ``folder`` may be a path or a URI of any file system that Spark reads.
    Without ``max_files_per_trigger`` a batch takes all files that are new.
    """
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                         max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A Kafka topic as a message stream with the columns of :data:`payrisk.schema.MESSAGE_SCHEMA`."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "value")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decode one micro-batch; decodable rows to ``decoded``, the rest to ``quarantine``."""
    decoded = msg.decode_messages(batch, keep=["partition", "offset", "value"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(decoded.filter("parse_ok").select(*INGESTED_COLUMNS), os.path.join(out_dir, "decoded"), batch_id)
        write_batch(decoded.filter(~F.col("parse_ok")).select(
            "partition", "offset", msg.payload_text("value").alias("payload")),
            os.path.join(out_dir, "quarantine"), batch_id)
    finally:
        decoded.unpersist()


def run_ingest(source: DataFrame, out_dir: str, available_now: bool = True, trigger: str = "5 seconds"):
    """Runs the landing stream into ``out_dir`` with its checkpoint there.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running on a ``trigger`` interval and is returned.
    """
    writer = (source.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger).start()


def arrival_counts(decoded: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per transaction id: the first arrival (kafka_ts, partition, offset) and the number of copies.

    ``carry`` columns are taken from the first arrival too. Copies of one id
    are combined map-side, so even a hot id reaches the final merge as one
    partial row per task.
    """
    carry = carry or []
    first = F.min(F.struct("kafka_ts", "partition", "offset", *carry)).alias("_first")
    return (decoded.filter(F.col("transaction_id").isNotNull())
                   .groupBy("transaction_id").agg(first, F.count(F.lit(1)).alias("copies"))
                   .select("transaction_id", "_first.partition", "_first.offset",
                           *[f"_first.{c}" for c in carry], "copies"))


def minute_counts(decoded: DataFrame) -> DataFrame:
    """Messages per one-minute event-time window (UTC-aligned), windows with events only."""
    return (decoded.filter(F.col("event_time").isNotNull())
                   .groupBy(F.window("event_time", "1 minute").alias("w"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.col("w.start").alias("window_start"), "rows"))


def watermarked_minute_counts(decoded_stream: DataFrame, lateness: str = "10 seconds") -> DataFrame:
    """Per-minute event-time counts that drop events later than ``lateness`` behind the stream."""
    return (decoded_stream.filter(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows"))


def replay_by_arrival(messages: DataFrame, folder: str, name: str, slices: int, files: int = 1) -> None:
    """Lands ``messages`` as the file topic ``<folder>/<name>.parquet``: ``slices`` spans of arrival time, ``files`` files each, oldest first.

    A stream that takes ``files`` files a batch then meets the messages in the order in which they arrived.
    """
    arrival = F.unix_micros("kafka_ts")
    staged = os.path.join(folder, "staged")
    messages.withColumn("arrival", arrival).repartitionByRange("arrival").sortWithinPartitions("arrival").write.parquet(staged)
    rows = messages.sparkSession.read.parquet(staged)
    cuts = sorted({int(c) for c in rows.approxQuantile("arrival", [i / slices for i in range(1, slices)], 0.1 / slices)}) if slices > 1 else []
    topic = os.path.join(folder, f"{name}.parquet")
    for number, (start, end) in enumerate(zip([None, *cuts], [*cuts, None], strict=True), 1):
        part = rows if start is None else rows.filter(F.col("arrival") >= start)  # sorted files: each slice reads its own row groups
        part = part if end is None else part.filter(F.col("arrival") < end)
        part = part.drop("arrival")
        part.repartition(files).write.mode("append").parquet(topic)
        # A slice of few messages fills fewer files; empty ones keep the next slice out of its batch.
        there = sum(file.endswith(".parquet") for file in list_dir(messages.sparkSession, topic))
        for _ in range(number * files - there):
            part.limit(0).write.mode("append").parquet(topic)


def run_watermarked_counts(messages_stream: DataFrame, out_dir: str, lateness: str = "10 seconds",
                           available_now: bool = True, trigger: str = "5 seconds"):
    """Per-minute event-time counts of a live message stream into a Parquet table under ``out_dir``.

    Append mode: a minute is written once the watermark (latest event time
    seen minus ``lateness``) has passed its end, and events of minutes that
    the watermark had passed when the batch before began are dropped. The
    latest minute stays open. The checkpoint sits beside the table.
    """
    decoded = msg.decode_messages(messages_stream, keep=["partition", "offset"])
    counts = watermarked_minute_counts(decoded, lateness)
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(out_dir, "minute_counts"))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    # Queries that may chain stateful steps judge lateness by the watermark of one batch earlier; this one has a single step.
    spark = messages_stream.sparkSession
    before = spark.conf.get(CHAINED_STATE)
    spark.conf.set(CHAINED_STATE, "false")
    try:
        q = writer.start()
    finally:
        spark.conf.set(CHAINED_STATE, before)
    if available_now:
        q.awaitTermination()
    return q
