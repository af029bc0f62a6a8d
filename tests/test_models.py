"""Saved models are served by name, selection takes an experiment table, and every scorer fills one prediction log."""

from dataclasses import replace

from pyspark.sql import functions as F

from payrisk.operators import iforest as ifo
from payrisk.operators import monitoring as mo
from payrisk.plans import anomaly, requests, supervised

SMALL = ifo.ForestParams(n_estimators=20, max_samples="auto", max_features=1.0, contamination=0.01, seed=5)


def test_scorers_serve_saved_models_and_share_a_log(spark, sf001, tmp_path, monkeypatch):
    registry = anomaly.train_and_save(spark, sf001, SMALL, str(tmp_path / "model"), "small")
    out, log = str(tmp_path / "trees"), str(tmp_path / "log")
    supervised.fit_forest(spark, sf001, out)
    supervised._register(registry, out, {})
    assert {(r["name"], r["version"]) for r in registry.describe().collect()} == {("small", 1), ("random_forest", 1)}

    def untrained(*args, **kwargs):
        raise AssertionError("a scorer that is given a registry must not train")

    monkeypatch.setattr(anomaly, "fit", untrained)
    monkeypatch.setattr(supervised, "fit_forest", untrained)
    verdicts = requests.request_scoring(spark, sf001, str(tmp_path / "requests"), registry, "small", log)
    classified = supervised.classify_with_confidence(spark, sf001, str(tmp_path / "classified"), registry, log)
    assert verdicts.filter(~F.col("valid") & F.col("prediction").isNotNull()).count() == 0
    served = verdicts.filter("valid").count() + classified.count()
    frauds = sum(df.filter("prediction = 1").count() for df in (verdicts, classified))
    clean = mo.clean_prediction_log(spark.read.parquet(log))
    kpis = mo.prediction_kpis(clean).first()
    assert (kpis["total"], kpis["fraud"], kpis["unknown"]) == (served, frauds, 0)
    assert clean.filter("logged_at IS NULL").count() == 0 and 0.5 <= kpis["mean_confidence"] <= 1


def test_selection_from_an_experiment_table(spark):
    rows = [("M01", 0.001, 100, "auto", 1.0, 0.5, 0.2), ("M02", 0.001, 200, "auto", 1.0, 0.7, 0.1),
            ("M03", 0.001, 300, "auto", 1.0, 0.7, 0.3), ("M13", 0.001, 300, "10000", 0.5, 0.7, 0.3)]
    table = spark.createDataFrame(rows, anomaly.EXPERIMENT_SCHEMA + ", recall double, f1_score double")
    assert anomaly.best_experiment(spark, "", table).first()["model_id"] == "M03"
    assert [r["model_id"] for r in anomaly.rank_experiments(spark, "", table).orderBy("rank").collect()] == [
        "M02", "M03", "M13", "M01"]
    assert [tuple(r) for r in anomaly.recall_by_contamination(spark, "", table).collect()] == [(0.001, 0.5, 0.7, 0.7)]


def test_unequal_refits_are_reported_unstable(spark, sf001, tmp_path):
    prepared, _ = anomaly.prepare(spark, sf001, str(tmp_path))
    one_tree = replace(SMALL, n_estimators=1, contamination=0.05)  # so few trees that the seed decides
    moved = anomaly._stability(prepared, one_tree, [1, 2, 3, 4], str(tmp_path)).collect()
    same = anomaly._stability(prepared, one_tree, [1, 1], str(tmp_path / "same")).collect()
    assert not any(r["stable"] for r in moved) and next(r for r in moved if r["metric"] == "recall")["std"] > 0
    assert all(r["stable"] and r["std"] == 0 for r in same)


def test_refits_with_the_same_trees_are_scored_once(spark, sf001, tmp_path, monkeypatch):
    prepared, _ = anomaly.prepare(spark, sf001, str(tmp_path))
    offsets, set_offset = [], anomaly.set_offset
    monkeypatch.setattr(anomaly, "set_offset", lambda rows, forest: offsets.append(forest.params.seed) or set_offset(rows, forest))
    anomaly._stability(prepared, SMALL, [1, 2, 1], str(tmp_path))
    assert offsets == [1, 2]


def test_history_is_scored_in_parts_of_similar_payments(spark, sf001, tmp_path, monkeypatch):
    registry = anomaly.train_and_save(spark, sf001, SMALL, str(tmp_path), "small")
    whole = anomaly.score_payment_history(spark, sf001, registry, "small")
    monkeypatch.setattr(ifo, "ROWS_TOGETHER", 1000)
    parts = anomaly.score_payment_history(spark, sf001, registry, "small")
    rows = spark.read.parquet(f"{sf001}/payments.parquet").count()
    assert parts.exceptAll(whole).count() == 0 and parts.count() == rows
    assert parts.select(F.spark_partition_id()).distinct().count() == -(-parts.filter("scored").count() // 1000)
