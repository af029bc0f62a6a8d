"""The prediction log: one line per served prediction, appended by every scorer and read by the prediction KPIs.

Each run of a scorer has a folder of its own, named by its source and run id. A
run that is tried again under its id adds no second line.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import shared_dir
from payrisk.sinks.models import list_dir

LOG_COLUMNS = ["logged_at", "step", "type", "amount", "prediction", "outcome", "confidence"]
LOG_SCHEMA = ("logged_at string, step int, type string, amount double, prediction int, outcome string, confidence string, "
              "source string, run string")


def prediction_log_path(spark: SparkSession) -> str:
    """Where scorers log unless told otherwise: one log for all runs, in the shared folder."""
    return os.path.join(shared_dir(spark), "prediction_log")


def append_lines(lines: DataFrame, path: str, source: str, run: str | None = None) -> None:
    """Appends lines that have the log's columns, unchanged, unless ``run`` of ``source`` has done so before."""
    folder = os.path.join(path, f"source={source}", f"run={run or uuid.uuid4().hex}")
    if "_SUCCESS" not in list_dir(lines.sparkSession, folder):
        lines.select(*LOG_COLUMNS).write.mode("overwrite").parquet(folder)  # what an attempt of this run left unfinished


def append_predictions(served: DataFrame, path: str, source: str, run: str | None = None) -> None:
    """Appends step, type, amount, prediction and, if there is one, confidence, with the time of serving.

    :func:`payrisk.operators.monitoring.clean_prediction_log` reads the lines.
    """
    confidence = F.coalesce(F.col("confidence").cast("string"), F.lit("")) if "confidence" in served.columns else F.lit("")
    append_lines(served.select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("logged_at"),
        F.col("step").cast("int").alias("step"), "type", F.col("amount").cast("double").alias("amount"),
        F.col("prediction").cast("int").alias("prediction"),
        F.when(F.col("prediction") == 1, "Fraud").otherwise("Legitimate").alias("outcome"),
        confidence.alias("confidence")), path, source, run)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the log with its ``source`` and ``run``."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)
