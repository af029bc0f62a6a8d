"""Recording streaming progress with a query listener.

Spark reports each finished micro-batch to registered listeners on the driver.
The recorder keeps one row per batch in the schema of the batch-progress table
(query id, run id, batch id, time, input rows, processing and trigger times),
so the stream reports can run on a live scorer's own history. Counters the
listener cannot see (rejected rows, alerts) stay null here; the scorer writes
them into its own progress table.
"""

from __future__ import annotations

import datetime
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from payrisk.streaming.scoring import PROGRESS_SCHEMA


class ProgressRecorder(StreamingQueryListener):
    def __init__(self):
        self._rows: list[tuple] = []
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        durations = p.durationMs or {}
        ts = datetime.datetime.fromisoformat(p.timestamp.replace("Z", "+00:00"))
        row = (str(p.id), str(p.runId), int(p.batchId), ts, int(p.numInputRows),
               float(durations.get("addBatch", durations.get("triggerExecution", 0))),
               float(durations["triggerExecution"]) if "triggerExecution" in durations else None,
               None, None, None, None)
        with self._lock:
            self._rows.append(row)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def wait_for(self, query, timeout_s: float = 30.0) -> bool:
        """Waits until the query's last reported batch has reached this recorder.

        Listener events are delivered asynchronously, after the batch commits;
        returns whether they all arrived within ``timeout_s``.
        """
        last = query.lastProgress
        if not last:
            return True
        run, batch = str(last["runId"]), int(last["batchId"])
        deadline = time.time() + timeout_s
        while time.time() < deadline:
            with self._lock:
                if any(r[1] == run and r[2] >= batch for r in self._rows):
                    return True
            time.sleep(0.05)
        return False

    def table(self, spark: SparkSession) -> DataFrame:
        """The recorded batches so far, one row each."""
        with self._lock:
            rows = list(self._rows)
        return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def record_progress(spark: SparkSession) -> ProgressRecorder:
    """Registers and returns a recorder for every stream query of this session."""
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    return recorder
