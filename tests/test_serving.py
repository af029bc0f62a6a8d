"""One prediction log for both scorers, the ROC area, drift over several ranges, and rings of frauds."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import drift
from payrisk.operators import evaluate as ev
from payrisk.operators.components import connected_components
from payrisk.operators.monitoring import clean_prediction_log, prediction_kpis
from payrisk.plans import anomaly, serving, supervised
from payrisk.sinks.models import ModelRegistry


def test_both_scorers_append_once_to_one_log(spark, data_dir, tmp_path):
    folder, out, log = f"{data_dir}/odd", str(tmp_path), str(tmp_path / "log")
    registry = anomaly.train_and_save(spark, folder, anomaly.BASELINE, out, "isolation_forest")
    supervised.supervised_training(spark, folder, out)  # names its forest in the same registry
    registry = ModelRegistry(spark, os.path.join(out, "models"))
    lines = serving.log_served_predictions(spark, folder, log, registry, "first")
    rows = list(map(tuple, lines.collect()))
    old = [("log", *r) for r in spark.read.parquet(f"{folder}/prediction_log.parquet").select(*lines.columns[1:]).collect()]
    assert Counter(map(repr, old)) == Counter(repr(r) for r in rows if r[0] == "log")
    found = Counter(r[0] for r in rows)
    assert found["requests"] > 0 and found["stream"] > 0
    assert all((r[6] == "Fraud") == (r[5] == 1) and (r[7] == "") == (r[0] == "requests") for r in rows if r[0] != "log")
    again = serving.log_served_predictions(spark, folder, log, registry, "first")  # the same run, tried again
    assert Counter(map(repr, map(tuple, again.collect()))) == Counter(map(repr, rows))
    more = serving.log_served_predictions(spark, folder, log, registry)
    assert more.count() == len(rows) + found["requests"] + found["stream"]
    assert prediction_kpis(clean_prediction_log(more)).first()["total"] == more.count()


@pytest.mark.parametrize("range_rows", [4, 1 << 20])
def test_roc_area_counts_ties_half(spark, range_rows):
    random = np.random.default_rng(7)
    scores, frauds = np.round(random.normal(size=300), 1), random.integers(0, 2, 300)
    frame = spark.createDataFrame(list(zip(scores.tolist(), frauds.tolist())), "anomaly_score double, isFraud int")
    bad, good = scores[frauds == 1][:, None], scores[frauds == 0][None]
    assert ev.roc_area(frame, range_rows=range_rows) == pytest.approx(((bad < good) + (bad == good) / 2).mean())
    assert ev.roc_area(frame.where("isFraud = 1")) is None and ev.roc_area(frame.limit(0)) is None


@pytest.mark.parametrize("range_rows", [5, 1 << 20])
def test_drift_is_the_largest_gap_at_any_value(spark, range_rows):
    random = np.random.default_rng(2)
    past, days = np.round(random.normal(size=80), 1), {d: np.round(random.normal(d, 1, 30 + d), 1) for d in range(3)}
    live = spark.createDataFrame([(d, v) for d, values in days.items() for v in values.tolist()], "day int, x double")
    table = spark.createDataFrame([(v,) for v in past.tolist()], "x double")
    got = {r.day: (r.live_rows, r.distance) for r in drift.number_drift(table, live, ["x"], range_rows).collect()}
    at = np.union1d(past, np.concatenate(list(days.values())))[:, None]
    for day, values in days.items():
        assert got[day] == (len(values), pytest.approx(np.abs((past <= at).mean(1) - (values <= at).mean(1)).max()))
    assert {r.distance for r in drift.number_drift(table.limit(0), live, ["x"]).collect()} == {None}
    assert drift.number_drift(table, live.limit(0), ["x"]).isEmpty()


def test_a_long_chain_and_a_hub_are_one_component_each(spark):
    chain, hub = [(i, i + 1) for i in range(100, 160)], [(1, i) for i in range(2, 60)] + [(7, 7), (3, 1)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(2, 60)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).filter(F.col("node").isNotNull()).isEmpty()
