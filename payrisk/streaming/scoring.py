"""The streaming scorer: messages in, severity-graded alerts out.

Per micro-batch: decode, reject what cannot be scored (with counts), scale,
score with the forest, and upsert one alert per flagged transaction into the
alert store. Alert ids are digests of the transaction id, so a replayed
message, a replayed batch or a restart maps to the same document and the
store keeps it once: the alert set does not depend on batch boundaries.
Each batch also has one row in a progress table (rows in, rejected, alerts,
processing time). A batch that runs again replaces its row, whose alerts are
counted from the store, so no sum changes. A failed attempt is noted and counts
as an error of the attempt that succeeds.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import severity, type_dummies
from payrisk.operators import features as fe
from payrisk.operators import iforest as ifo
from payrisk.operators import quality as qa
from payrisk.schema import ALERT_SCHEMA
from payrisk.sinks.alerts import AlertStore
from payrisk.sinks.models import list_dir
from payrisk.sources import messages as msg
from payrisk.streaming.ingest import write_batch

PROGRESS_SCHEMA = ("query_id string, run_id string, batch_id bigint, progress_ts timestamp, input_rows bigint, "
                   "process_ms double, trigger_ms double, rejected_rows bigint, alert_rows bigint, "
                   "alerts_written bigint, error_count bigint")
PROGRESS_TABLE = "batch_progress.parquet"  # named as the stream reports read it
FAILURE_SCHEMA = "failed_batch bigint, run_id string, message string"


def utc_now_text(fmt: str = "yyyy-MM-dd'T'HH:mm:ss'Z'"):
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), fmt)


def score_messages(decoded: DataFrame, forest: ifo.Forest, scaler: fe.Scaler) -> DataFrame:
    """Scorable decoded messages with prediction, and anomaly_score where it is 1; unscorable rows are dropped."""
    ok = qa.scorable(decoded)
    dummies = {k: v for k, v in type_dummies("type").items() if k in scaler.features}
    scaled = ok.withColumns({f"scaled_{f}": (dummies.get(f, F.col(f).cast("double")) - F.lit(m)) / F.lit(s)
                             for f, m, s in zip(scaler.features, scaler.means, scaler.scales)})
    return ifo.score_flagged(scaled, forest)


def alert_documents(scored: DataFrame, high: float = -0.8, medium: float = -0.4) -> DataFrame:
    """One alert document per flagged row, in the store's schema."""
    flagged = scored.filter(F.col("prediction") == 1)
    ident = F.when(F.col("transaction_id").isNotNull(), F.concat(F.lit("tx:"), F.col("transaction_id"))) \
             .otherwise(F.concat_ws(":", F.lit("msg"), F.col("partition").cast("string"), F.col("offset").cast("string")))
    return flagged.select(
        F.substring(F.sha2(ident, 256), 1, 24).alias("alert_id"), "transaction_id",
        F.col("timestamp").alias("event_time"), utc_now_text().alias("detection_time"),
        "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
        F.col("prediction").cast("int").alias("prediction"), "anomaly_score",
        severity("anomaly_score", high, medium).alias("severity")).select(*ALERT_SCHEMA.fieldNames())


class StreamScorer:
    """The foreachBatch handler: scores a batch, upserts alerts, records progress."""

    def __init__(self, forest: ifo.Forest, scaler: fe.Scaler, out_dir: str, query_id: str | None = None):
        self.forest, self.scaler, self.out_dir = forest, scaler, out_dir
        self.query_id = query_id or "stream_scoring"
        self.run_id = uuid.uuid4().hex
        self.last = time.time()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self._score(batch, batch_id)
        except Exception as failure:
            note = batch.sparkSession.createDataFrame([(int(batch_id), self.run_id, str(failure)[:1000])], FAILURE_SCHEMA)
            note.write.mode("append").parquet(os.path.join(self.out_dir, "failures"))
            raise

    def _score(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = time.time()
        trigger_ms = (start - self.last) * 1000.0
        self.last = start
        decoded = msg.decode_messages(batch, keep=["partition", "offset", "kafka_ts"]) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        scored = score_messages(decoded, self.forest, self.scaler).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            read, kept = decoded.count(), scored.count()
            stored = AlertStore(os.path.join(self.out_dir, "alerts"), spark).merge(
                alert_documents(scored), f"{self.query_id}:{batch_id}")
        finally:
            scored.unpersist()
            decoded.unpersist()
        row = (self.query_id, self.run_id, int(batch_id), None, read, (time.time() - start) * 1000.0,
               trigger_ms, read - kept, stored.raised, stored.written, failures(spark, self.out_dir, batch_id))
        progress = spark.createDataFrame([row], PROGRESS_SCHEMA).withColumn("progress_ts", F.current_timestamp())
        write_batch(progress, os.path.join(self.out_dir, PROGRESS_TABLE), batch_id)


def failures(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """How many attempts at a batch have failed."""
    if "failures" not in list_dir(spark, out_dir):
        return 0
    noted = spark.read.schema(FAILURE_SCHEMA).parquet(os.path.join(out_dir, "failures"))
    return noted.filter(F.col("failed_batch") == batch_id).count()


def run_scoring(source: DataFrame, forest: ifo.Forest, scaler: fe.Scaler, out_dir: str,
                available_now: bool = True, trigger: str = "5 seconds", query_id: str | None = None):
    """Runs the scorer with its checkpoint under ``out_dir``; live runs use a five-second trigger."""
    writer = (source.writeStream.foreachBatch(StreamScorer(forest, scaler, out_dir, query_id))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger).start()


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert store written by a scorer run, one alert per transaction."""
    return AlertStore(os.path.join(out_dir, "alerts"), spark).read()


def progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each micro-batch of a scorer's runs."""
    columns = [field.split()[0] for field in PROGRESS_SCHEMA.split(", ")]
    return spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(out_dir, PROGRESS_TABLE)).select(*columns)
