"""Scoring-service jobs: request validation and anomaly scoring of request bodies.

Each request is validated on its own; an invalid body yields its errors and
never fails the batch. Valid bodies are aligned to the model's feature order,
scaled with the stored scaler and scored by the forest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import iforest as ifo
from payrisk.operators import quality as qa
from payrisk.plans import anomaly
from payrisk.plans.common import load
from payrisk.schema import ANOMALY_FEATURES
from payrisk.session import run_dir
from payrisk.sinks.models import ModelRegistry
from payrisk.sinks.predictions import append_predictions, prediction_log_path


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Per request: parsed, valid, and the sorted missing, extra and mistyped feature names."""
    checked = qa.validate_json_features(load(spark, base, "score_requests"), "body", ANOMALY_FEATURES)
    return checked.select("request_id", "parsed", "valid", "missing", "extra", "wrong_type")


def _validate_sql() -> str:
    req = ANOMALY_FEATURES
    dummies = [k for k in req if k.startswith("type_")]
    req_list = "[" + ", ".join(f"'{k}'" for k in req) + "]"
    kinds = []
    for k in req:
        bad = f"(json_type(o, '$.{k}') IS NOT NULL AND json_type(o, '$.{k}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'))"
        if k in dummies:
            bad = f"(NOT has_type AND {bad})"
        kinds.append(f"CASE WHEN {bad} THEN '{k}' END")
    return f"""
WITH r AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS js FROM score_requests),
o AS (SELECT request_id, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS o FROM r),
k AS (SELECT request_id, o, o IS NOT NULL AS parsed,
             coalesce(list_distinct(json_keys(o)), []) AS keys FROM o),
t AS (SELECT *, list_contains(keys, 'type') AS has_type FROM k),
e AS (SELECT *, CASE WHEN has_type THEN list_distinct(list_concat(list_filter(keys, lambda x: x <> 'type'),
                     [{", ".join(f"'{d}'" for d in dummies)}])) ELSE keys END AS eff FROM t)
SELECT request_id, parsed,
       parsed AND len(list_filter({req_list}, lambda x: NOT list_contains(eff, x))) = 0
              AND len(list_filter([{", ".join(kinds)}], lambda x: x IS NOT NULL)) = 0 AS valid,
       CASE WHEN parsed THEN list_sort(list_filter({req_list}, lambda x: NOT list_contains(eff, x))) ELSE [] END AS missing,
       CASE WHEN parsed THEN list_sort(list_filter(eff, lambda x: NOT list_contains({req_list}, x))) ELSE [] END AS extra,
       CASE WHEN parsed THEN list_sort(list_filter([{", ".join(kinds)}], lambda x: x IS NOT NULL)) ELSE [] END AS wrong_type
FROM e
"""


VALIDATE_REQUESTS_SQL = _validate_sql()


def zero_filled_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten model features of every request without a mistyped one; absent features are 0 and listed in ``filled``."""
    checked = qa.validate_json_features(load(spark, base, "score_requests"), "body", ANOMALY_FEATURES)
    rows = qa.request_features(checked.filter(F.col("parsed") & (F.size("wrong_type") == 0)), ANOMALY_FEATURES)
    return rows.select("request_id", *[F.coalesce(f, F.lit(0.0)).alias(f) for f in ANOMALY_FEATURES], F.col("missing").alias("filled"))


def score_requests(requests: DataFrame, forest: ifo.Forest, scaler, body: str = "body",
                   key: str = "request_id") -> DataFrame:
    """key, valid, errors and, for valid bodies, prediction, anomaly_score (6 places), is_fraud and label.

    The verdict is decided on the unrounded score; the score is rounded for output.
    """
    feats = qa.request_features(qa.validate_json_features(requests, body, ANOMALY_FEATURES), ANOMALY_FEATURES)
    scaled = feats.withColumns({f"scaled_{f}": F.when(F.col("valid"), (F.col(f) - F.lit(m)) / F.lit(s))
                                for f, m, s in zip(scaler.features, scaler.means, scaler.scales)})
    scored = ifo.score(scaled, forest)
    verdict = F.when(F.col("valid"), F.col("prediction"))
    return scored.select(
        key, "valid", (F.size("missing") + F.size("wrong_type")).cast("int").alias("errors"),
        verdict.alias("prediction"), F.when(F.col("valid"), F.round("anomaly_score", 6)).alias("anomaly_score"),
        (verdict == 1).alias("is_fraud"), F.when(verdict == 1, "FRAUD").when(verdict == 0, "NORMAL").alias("label"),
        F.try_variant_get(F.col("_v"), "$.step", "int").alias("step"),
        F.try_variant_get(F.col("_v"), "$.type", "string").alias("type"),
        F.try_variant_get(F.col("_v"), "$.amount", "double").alias("amount"))


def request_scoring(spark: SparkSession, base: str, out_dir: str | None = None, registry: ModelRegistry | None = None,
                    model: str = "isolation_forest", log: str | None = None, run: str | None = None) -> DataFrame:
    """Validates and scores every scoring request with an isolation forest; logs served predictions.

    Serves the newest version of ``model`` in ``registry``; without a registry,
    the baseline forest is trained first. Predictions for valid requests are
    appended to the prediction log, by default the one in the shared folder, once for each ``run``.
    """
    out_dir = out_dir or run_dir(spark, "request_scoring")
    registry = registry or anomaly.train_and_save(spark, base, anomaly.BASELINE, out_dir, model)
    forest, scaler, _ = registry.load_forest(model)
    path = os.path.join(out_dir, "verdicts")
    score_requests(load(spark, base, "score_requests"), forest, scaler).write.mode("overwrite").parquet(path)
    verdicts = spark.read.parquet(path)
    append_predictions(verdicts.filter("valid"), log or prediction_log_path(spark), "requests", run)
    return verdicts.select("request_id", "valid", "errors", "prediction", "anomaly_score", "is_fraud", "label")
