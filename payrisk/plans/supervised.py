"""Supervised jobs: the random forest, the logistic baseline and confidence scoring of stream messages."""

from __future__ import annotations

import os

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import is_number
from payrisk.operators import evaluate as ev
from payrisk.operators import features as fe
from payrisk.operators import quality as qa
from payrisk.operators import sampling as sa
from payrisk.operators import supervised as su
from payrisk.operators.forests import fit_random_forest
from payrisk.operators.partitioning import dealt_for_training
from payrisk.plans.common import payments
from payrisk.plans.messages import messages
from payrisk.schema import DATA_COLUMNS
from payrisk.session import run_dir
from payrisk.sinks.models import ModelRegistry
from payrisk.sinks.predictions import append_predictions, prediction_log_path
from payrisk.sources import messages as msg


def _prepare(spark: SparkSession, base: str, out_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Writes the type vocabulary and the encoded, split rows; returns (rows, vocabulary)."""
    fpath = os.path.join(out_dir, "filled")
    su.filled_rows(payments(spark, base)).write.mode("overwrite").parquet(fpath)
    filled = spark.read.parquet(fpath)
    vpath = os.path.join(out_dir, "type_vocabulary")
    fe.fit_vocabulary(filled, "type").coalesce(1).write.mode("overwrite").parquet(vpath)
    vocab = spark.read.parquet(vpath)
    rows = sa.random_split(su.encoded_rows(filled, vocab), "seq", 0.2, seed)
    rpath = os.path.join(out_dir, "rows")
    su.assembler().transform(rows).write.mode("overwrite").partitionBy("split").parquet(rpath)
    return spark.read.parquet(rpath), vocab


def prepare_supervised_training(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The supervised training table: repeats removed, gaps filled from earlier rows, type encoded, account names dropped.

    Writes the table, the type vocabulary and a report of the raw rows (count, missing values, repeats) under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "prepare_supervised_training")
    raw = payments(spark, base)
    missing = raw.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(~is_number(c) if t == "double" else F.col(c).isNull()).alias(f"missing_{c}")
                                                         for c, t in raw.dtypes])
    distinct = qa.dedupe_records(raw).count()
    missing.withColumn("repeats", F.col("rows") - distinct).write.parquet(os.path.join(out_dir, "report"))
    fpath, vpath, tpath = (os.path.join(out_dir, name) for name in ("filled", "type_vocabulary", "training"))
    su.filled_rows(raw).write.parquet(fpath)
    filled = spark.read.parquet(fpath)
    fe.fit_vocabulary(filled, "type").coalesce(1).write.parquet(vpath)
    fe.label_encode(filled, spark.read.parquet(vpath), "type", "type_code").select(
        "seq", "step", F.col("type_code").cast("int").alias("type_code"), "amount", "oldbalanceOrg", "newbalanceOrig",
        "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud").write.parquet(tpath)
    return spark.read.parquet(tpath)


def _report(scored: DataFrame) -> DataFrame:
    counts = ev.confusion_counts(scored.withColumn("y", F.col("label").cast("int")),
                                 {"model": F.col("prediction").cast("int")}, label="y")
    rep = ev.classification_report(counts, label_col="class", with_accuracy=False)
    return rep.select("class", "precision", "recall", "f1", "support")


def fit_forest(spark: SparkSession, base: str, out_dir: str) -> tuple[RandomForestClassificationModel, DataFrame]:
    """Fits the random forest and saves it under ``out_dir``; returns the model and the split rows."""
    rows, _ = _prepare(spark, base, out_dir)
    model = fit_random_forest(rows.filter(F.col("split") == "train"), su.SUPERVISED_FEATURES, su.random_forest())
    model.write().overwrite().save(os.path.join(out_dir, "random_forest"))
    return model, rows


def _register(registry: ModelRegistry, out_dir: str, metrics: dict) -> None:
    """Names the forest and type vocabulary below ``out_dir`` as the next version of ``random_forest``."""
    registry.save_manifest("random_forest", {
        "kind": "random_forest", "path": os.path.join(out_dir, "random_forest"), "features": su.SUPERVISED_FEATURES,
        "vocabulary": os.path.join(out_dir, "type_vocabulary"), "metrics": metrics})


def supervised_training(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Trains the 50-tree random forest and reports per-class quality on the held-out fifth.

    Saves the model (MLlib format) and the type vocabulary, names both in the registry, and writes the report.
    """
    out_dir = out_dir or run_dir(spark, "supervised_training")
    model, rows = fit_forest(spark, base, out_dir)
    report = _report(model.transform(rows.filter(F.col("split") == "test")))
    path = os.path.join(out_dir, "classification_report")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    _register(ModelRegistry(spark, os.path.join(out_dir, "models")), out_dir,
              {f"f1_{r['class']}": r["f1"] for r in report.collect()})
    return report


def logistic_regression_baseline(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The L2 logistic baseline (C = 1) on unscaled features, reported like the forest."""
    out_dir = out_dir or run_dir(spark, "logistic_regression_baseline")
    rows, _ = _prepare(spark, base, out_dir)
    train = dealt_for_training(rows.filter(F.col("split") == "train"))
    model = su.logistic_regression(train.count()).fit(train)
    model.write().overwrite().save(os.path.join(out_dir, "logistic_regression"))
    return _report(model.transform(rows.filter(F.col("split") == "test")))


def classify_with_confidence(spark: SparkSession, base: str, out_dir: str | None = None,
                             registry: ModelRegistry | None = None, log: str | None = None, run: str | None = None) -> DataFrame:
    """Scores decoded stream transactions with the forest and attaches the confidence of each verdict.

    Messages missing one of the eight features, or with a type the model has
    not seen, are left out. Serves the newest random forest in ``registry``;
    without a registry, one is trained first. Predictions are appended to the
    prediction log, by default the one in the shared folder, once for each ``run``.
    """
    out_dir = out_dir or run_dir(spark, "classify_with_confidence")
    if registry is None:
        registry = ModelRegistry(spark, os.path.join(out_dir, "models"))
        fit_forest(spark, base, out_dir)
        _register(registry, out_dir, {})
    saved = registry.manifest("random_forest")
    model, vocab = RandomForestClassificationModel.load(saved["path"]), spark.read.parquet(saved["vocabulary"])
    decoded = msg.decode_messages(messages(spark, base), keep=["partition", "offset"])
    coded = fe.label_encode(decoded, vocab, "type", "type_code")
    feats = coded.select("partition", "offset", "transaction_id", "step", "type", "amount",
                         *[F.col(c).cast("double").alias(c) for c in su.SUPERVISED_FEATURES if c not in ("step", "amount")],
                         F.col("step").cast("double").alias("_step"), F.col("amount").cast("double").alias("_amount"))
    feats = feats.drop("step", "amount").withColumnsRenamed({"_step": "step", "_amount": "amount"})
    feats = feats.dropna(subset=su.SUPERVISED_FEATURES)
    scored = su.with_confidence(model.transform(su.assembler().transform(feats)))
    out = scored.select("partition", "offset", "transaction_id", "prediction",
                        F.when(F.col("prediction") == 1, "Fraud").otherwise("Normal").alias("label"),
                        "confidence", "step", "type", "amount")
    path = os.path.join(out_dir, "verdicts")
    out.write.mode("overwrite").parquet(path)
    verdicts = spark.read.parquet(path)
    append_predictions(verdicts, log or prediction_log_path(spark), "stream", run)
    return verdicts.select("partition", "offset", "transaction_id", "prediction", "label", "confidence")


def _prepare_sql() -> str:
    """DuckDB SQL of :func:`prepare_supervised_training`."""
    columns = ", ".join(DATA_COLUMNS)
    filled = ", ".join(f"last_value(CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN {c} END IGNORE NULLS) OVER (ORDER BY seq) AS {c}"
                       for c in DATA_COLUMNS)
    whole = " AND ".join(f"{c} IS NOT NULL" for c in DATA_COLUMNS)
    return f"""
WITH d AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY {columns} ORDER BY seq) = 1),
f AS (SELECT * FROM (SELECT seq, {filled} FROM d) WHERE {whole})
SELECT seq, step, CAST(dense_rank() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code, amount, oldbalanceOrg, newbalanceOrig,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud FROM f
"""


PREPARE_SUPERVISED_TRAINING_SQL = _prepare_sql()
