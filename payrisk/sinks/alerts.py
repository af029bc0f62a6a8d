"""An idempotent alert store on Parquet files: one alert per transaction.

Within a batch, documents of one transaction are merged into the earliest
detection. A transaction that the store already holds gets no second alert, so
replaying a batch after a restart adds nothing and reads need no merging.
Alerts without a transaction id are keyed on their own ``alert_id``.

A batch may carry a name of its own, kept with the alerts it stored. So a batch
that runs again still finds how many alerts are its own.

Alerts are partitioned by a hash bucket of that key. The check for new keys
lists the batch's buckets (at most ``buckets`` numbers) and reads only those
partitions of the store. Choose more buckets for larger stores so that a
micro-batch touches a small share of them, and keep the same number for the
life of a store.

Many small batches leave many small files. :meth:`AlertStore.compact` writes
their alerts to fewer, fuller files in a folder of its own, then a list of the
files that these replace. Readers count a merge once that list is complete and
pass over the files it names, so they see each alert once before, during and
after it. Replaced files stay on disk for readers that began earlier;
:meth:`AlertStore.replaced` names them for the storage's own clean-up.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.monitoring import alert_key, merge_alerts
from payrisk.schema import ALERT_SCHEMA
from payrisk.sinks.models import list_dir

STORE_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("copies", T.LongType())])
FILE_SCHEMA = T.StructType([*STORE_SCHEMA.fields, T.StructField("batch", T.StringType()), T.StructField("merge", T.StringType()),
                            T.StructField("bucket", T.IntegerType())])
UNMERGED = "0"  # the folder that batches write to


class Stored(NamedTuple):
    """``raised``: alerts of the batch that no other batch stored before; ``written``: alerts the store holds for the batch."""

    raised: int
    written: int


class AlertStore:
    def __init__(self, path: str, spark: SparkSession | None = None, buckets: int = 64):
        self.buckets = buckets
        self.alerts = os.path.join(path, "alerts")
        self.merges = os.path.join(path, "merges")
        self.spark = spark or SparkSession.getActiveSession()

    def _exists(self) -> bool:
        return bool(list_dir(self.spark, self.alerts))

    def _merges(self) -> list[str]:
        """The merges that are complete."""
        return [m for m in list_dir(self.spark, self.merges) if "_SUCCESS" in list_dir(self.spark, os.path.join(self.merges, m))]

    def _replaced(self, merges: list[str]) -> set[str]:
        return {r["value"] for r in self.spark.read.text([os.path.join(self.merges, m) for m in merges]).collect()} if merges else set()

    def replaced(self) -> list[str]:
        """Paths of the files whose alerts have moved to others; only readers that began before the merge still need them."""
        return sorted(os.path.join(self.alerts, name) for name in self._replaced(self._merges()))

    def _bucketed(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], FILE_SCHEMA)
        merges = self._merges()
        files = self.spark.read.schema(FILE_SCHEMA).parquet(self.alerts)
        if not merges:
            return files.filter(F.col("merge") == UNMERGED)
        gone, counted = self._replaced(merges), {f"merge={m}" for m in (UNMERGED, *merges)}
        names = ["/".join(path.split("/")[-3:]) for path in files.inputFiles()]
        live = [os.path.join(self.alerts, name) for name in names if name not in gone and name.split("/")[0] in counted]
        return self.spark.read.schema(FILE_SCHEMA).option("basePath", self.alerts).parquet(*live)

    def upsert(self, batch: DataFrame) -> int:
        """Adds an alert for each of the batch's transactions that the store does not hold yet; returns how many."""
        return self.merge(batch).written

    def merge(self, batch: DataFrame, name: str | None = None) -> Stored:
        """Adds an alert for each of the batch's transactions that the store does not hold yet.

        A batch without new transactions writes nothing. Without a ``name``, alerts from earlier runs of the batch count as others'.
        """
        new = merge_alerts(batch.select(*ALERT_SCHEMA.fieldNames())).withColumn("_key", alert_key())
        new = new.withColumn("bucket", F.pmod(F.xxhash64("_key"), F.lit(self.buckets)).cast("int"))
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        own = (F.col("batch") == name) & F.col("bucket").isin(touched)
        before = 0
        if self._exists():
            held = self._bucketed().filter(F.col("bucket").isin(touched)).select("bucket", alert_key().alias("_key"))
            new = new.join(held, ["bucket", "_key"], "left_anti")
            before = self._bucketed().filter(own).count() if name else 0
        new = new.select(*STORE_SCHEMA.fieldNames(), F.lit(name).cast("string").alias("batch"), "bucket").persist()
        try:
            found = new.count()
            if found:
                new.write.mode("append").partitionBy("bucket").parquet(os.path.join(self.alerts, f"merge={UNMERGED}"))
            return Stored(before + found, self._bucketed().filter(own).count() if name else found)
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        """Every stored alert with ``copies``, the documents merged into it when it was stored."""
        return self._bucketed().select(*STORE_SCHEMA.fieldNames())

    def located(self) -> DataFrame:
        """Every stored alert with ``file``, the store's name for the file that holds it."""
        if not self._exists():
            return self.read().withColumn("file", F.lit(None).cast("string"))
        return self._bucketed().select(*STORE_SCHEMA.fieldNames(), _file_name().alias("file"))

    def compact(self, rows_per_file: int = 1 << 20) -> int:
        """Merges the files of each bucket that are less than half full; returns how many files were replaced.

        Run one merge at a time; batches and readers may go on meanwhile. A merge that stops halfway changes nothing.
        """
        if not self._exists():
            return 0
        # One row for each file, as many as Spark lists to plan any read of the store.
        files = [r for r in self._bucketed().groupBy("bucket", _file_name().alias("file")).count().collect()
                 if r["count"] < rows_per_file / 2]
        held: dict[int, list] = {}
        for row in files:
            held.setdefault(row["bucket"], []).append(row)
        held = {bucket: rows for bucket, rows in held.items() if len(rows) > 1}
        if not held:
            return 0
        names = [r["file"] for rows in held.values() for r in rows]
        parts = {bucket: -(-sum(r["count"] for r in rows) // rows_per_file) for bucket, rows in held.items()}
        part = F.pmod(F.xxhash64("alert_id"), F.create_map(*[F.lit(x) for item in parts.items() for x in item])[F.col("bucket")])
        merge = uuid.uuid4().hex
        (self.spark.read.schema(FILE_SCHEMA).option("basePath", self.alerts).parquet(*[os.path.join(self.alerts, n) for n in names])
         .drop("merge").repartition(sum(parts.values()), "bucket", part)
         .write.partitionBy("bucket").parquet(os.path.join(self.alerts, f"merge={merge}")))
        self.spark.createDataFrame([(name,) for name in names], "value string").coalesce(1).write.text(os.path.join(self.merges, merge))
        return len(names)


def _file_name() -> Column:
    """Folder of the merge, bucket and file: what sets a file of the store apart."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -3)
