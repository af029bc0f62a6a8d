"""The three model families on the same held-out payments."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import evaluate as ev
from payrisk.operators import features as fe
from payrisk.operators import iforest as ifo
from payrisk.operators import supervised as su
from payrisk.operators.forests import fit_random_forest
from payrisk.operators.partitioning import dealt_for_training
from payrisk.plans import anomaly
from payrisk.plans.common import payments
from payrisk.schema import SUPERVISED_FEATURES
from payrisk.session import run_dir
from payrisk.sinks.models import ModelRegistry

RESULT_SCHEMA = ("model string, test_rows bigint, frauds bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
                 "precision double, recall double, f1 double, roc_auc double")


def evaluate_scores(scored: DataFrame) -> dict:
    """Counts, metrics and the area under the ROC curve; ``scored`` has ``isFraud``, ``prediction`` and ``score``, lower for likelier fraud."""
    found = ev.binary_metrics(ev.confusion_counts(scored, {"model": "prediction"})).first().asDict()
    found.pop("predictor")
    cells = {c: found[c] for c in ("tp", "fp", "fn", "tn")}
    return {"test_rows": sum(cells.values()), "frauds": cells["tp"] + cells["fn"], **found, "roc_auc": ev.roc_area(scored, "score")}


def classified(model, rows: DataFrame) -> DataFrame:
    """``seq``, ``isFraud``, ``prediction`` and ``score``: the fraud probability, negated."""
    return model.transform(rows).select("seq", F.col("label").cast("int").alias("isFraud"), F.col("prediction").cast("int").alias("prediction"),
                                        (-vector_to_array("probability")[1]).alias("score"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _check_reloaded(saved: DataFrame, again: DataFrame, name: str) -> None:
    changed = saved.join(again.select("seq", F.col("score").alias("again")), "seq", "left").filter(~F.col("score").eqNullSafe(F.col("again")))
    if not changed.isEmpty():
        raise RuntimeError(f"{name} scores differently after reloading")


def compare_model_families(spark: SparkSession, base: str, out_dir: str | None = None, registry: ModelRegistry | None = None) -> DataFrame:
    """Isolation forest, random forest and logistic regression, fitted on one split and measured on its test rows.

    Each model is saved in ``registry`` (by default a new one under ``out_dir``) with its metrics and its scaler or
    type vocabulary, then loaded again; the job fails if a loaded model scores any test row differently.
    """
    out_dir = out_dir or run_dir(spark, "compare_model_families")
    registry = registry or ModelRegistry(spark, os.path.join(out_dir, "models"))
    prepared, scaler = anomaly.prepare(spark, base, out_dir)
    results = []

    def add(name: str, metrics: dict) -> None:
        results.append((name, *[metrics[field.split()[0]] for field in RESULT_SCHEMA.split(", ")[1:]]))

    forest, nodes = anomaly.fit(prepared, anomaly.BASELINE, out_dir, "isolation_forest")
    test = anomaly.test_predictions(prepared, forest).withColumnRenamed("anomaly_score", "score")
    test = _written(test, os.path.join(out_dir, "isolation_forest"))
    metrics = evaluate_scores(test)
    version = registry.save_forest("isolation_forest", forest, nodes, scaler, metrics)
    again = ifo.score(prepared.filter(F.col("split") == "test"), registry.load_forest("isolation_forest", version)[0])
    _check_reloaded(test, again.select("seq", F.col("anomaly_score").alias("score")), "isolation_forest")
    add("isolation_forest", metrics)

    kept = payments(spark, base).join(prepared.select("seq", "split"), "seq")
    vocabulary = _written(fe.fit_vocabulary(kept, "type").coalesce(1), os.path.join(out_dir, "type_vocabulary"))
    coded = su.encoded_rows(kept, vocabulary).join(prepared.select("seq", "split"), "seq")
    rows = _written(su.assembler().transform(coded), os.path.join(out_dir, "encoded"))
    train, held_out = (rows.filter(F.col("split") == part) for part in ("train", "test"))
    for name in ("random_forest", "logistic_regression"):
        model = (fit_random_forest(train, SUPERVISED_FEATURES, su.random_forest()) if name == "random_forest"
                 else su.logistic_regression(train.count()).fit(dealt_for_training(train)))
        test = _written(classified(model, held_out), os.path.join(out_dir, name))
        metrics = evaluate_scores(test)
        version = registry.save_classifier(name, model, vocabulary, SUPERVISED_FEATURES, metrics)
        _check_reloaded(test, classified(registry.load_classifier(name, version)[0], held_out), name)
        add(name, metrics)
    return spark.createDataFrame(results, RESULT_SCHEMA)
