"""Both scorers at work on one lasting prediction log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrisk.plans.common import load
from payrisk.plans.requests import request_scoring
from payrisk.plans.supervised import classify_with_confidence
from payrisk.session import run_dir
from payrisk.sinks.models import ModelRegistry
from payrisk.sinks.predictions import LOG_COLUMNS, append_lines, read_predictions


def log_served_predictions(spark: SparkSession, base: str, log: str | None = None, registry: ModelRegistry | None = None,
                           run: str | None = None) -> DataFrame:
    """Appends the predictions of the request scorer and of the stream classifier to one log; returns every line with its source.

    A new log starts with the lines of ``prediction_log``. Give ``log`` again to go on with it, and ``run`` again to repeat a
    run that failed: lines it has already written stay as they are. Serves the models in ``registry``, or trains them.
    """
    log = log or os.path.join(run_dir(spark, "log_served_predictions"), "prediction_log")
    append_lines(load(spark, base, "prediction_log"), log, "log", "start")
    request_scoring(spark, base, registry=registry, log=log, run=run)
    classify_with_confidence(spark, base, registry=registry, log=log, run=run)
    return read_predictions(spark, log).select("source", *LOG_COLUMNS)
