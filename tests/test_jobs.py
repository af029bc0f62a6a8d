"""Jobs without a SQL statement of their result, checked by round trips, bounds and brute force."""

import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from payrisk.operators import iforest as ifo
from payrisk.operators.features import Scaler
from payrisk.plans import preparation, requests
from payrisk.schema import ANOMALY_FEATURES


def test_approximate_quantile_rank_bound(spark, sf001):
    r = preparation.high_value_quantile_approx(spark, sf001).first()
    amounts = spark.read.parquet(os.path.join(sf001, "payments.parquet")).select("amount").toPandas()["amount"]
    vals = np.sort(amounts.dropna().to_numpy())
    n = len(vals)
    assert r["n"] == n and r["above"] == int((vals > r["threshold"]).sum())
    lo, hi = np.searchsorted(vals, r["threshold"], "left"), np.searchsorted(vals, r["threshold"], "right")
    # Some rank of the threshold lies within 0.001 n of 0.95 n.
    assert lo - 0.001 * n <= 0.95 * n <= hi + 0.001 * n


def test_exact_quantile_matches_numpy(spark, sf001):
    got = preparation.high_value_quantile(spark, sf001).first()["threshold"]
    amounts = spark.read.parquet(os.path.join(sf001, "payments.parquet")).select("amount").toPandas()["amount"]
    assert math.isclose(got, float(np.quantile(amounts.dropna().to_numpy(), 0.95)), rel_tol=1e-12)


def test_request_verdicts(spark):
    # Made-up request bodies, some deliberately malformed.
    bodies = [
        '{"step": 7, "type": "CASH_OUT", "amount": 512.25, "oldbalanceOrg": 2048.5, "newbalanceOrig": 1536.25,'
        ' "oldbalanceDest": 10, "newbalanceDest": 522.25, "note": "x"}',
        '{"step": 7, "type": "CASH_OUT", "amount": 512.25, "oldbalanceOrg": 2048.5, "newbalanceOrig": 1536.25,'
        ' "oldbalanceDest": 10, "newbalanceDest": 522.25, "note": "x"}',
        '{"step": 1, "type": "PAYMENT", "oldbalanceOrg": 1, "newbalanceOrig": 1, "oldbalanceDest": 0, "newbalanceDest": 0}',
        '{"step": 1, "type": "PAYMENT", "amount": "lots", "oldbalanceOrg": 1, "newbalanceOrig": 1,'
        ' "oldbalanceDest": 0, "newbalanceDest": 0}',
        '{"step": 1, "type_CASH_OUT": 0, "type_DEBIT": 0, "type_PAYMENT": 1, "type_TRANSFER": 0, "amount": 5,'
        ' "oldbalanceOrg": 1, "newbalanceOrig": 1, "oldbalanceDest": 0, "newbalanceDest": 0, "extra": true}',
        '{"step": 1, "amount"',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    rng = np.random.default_rng(1)
    train = spark.createDataFrame([tuple(float(x) for x in row) for row in rng.normal(size=(500, 10))],
                                  ", ".join(f"scaled_{f} double" for f in ANOMALY_FEATURES))
    forest = ifo.fit_forest(train.withColumn("seq", F.monotonically_increasing_id()),
                            [f"scaled_{f}" for f in ANOMALY_FEATURES], ifo.ForestParams(20, "auto", 1.0, 0.05, 1))
    scaler = Scaler(list(ANOMALY_FEATURES), [0.0] * 10, [1e5] * 10)
    got = {r["request_id"]: r for r in requests.score_requests(df, forest, scaler).collect()}
    assert got[0]["valid"] and got[0]["prediction"] in (0, 1) and got[0]["label"] in ("FRAUD", "NORMAL")
    assert (got[0]["anomaly_score"], got[0]["label"]) == (got[1]["anomaly_score"], got[1]["label"])
    assert not got[2]["valid"] and got[2]["errors"] == 1 and got[2]["prediction"] is None
    assert not got[3]["valid"] and got[3]["errors"] == 1
    assert got[4]["valid"] and got[4]["errors"] == 0
    assert not got[5]["valid"] and got[5]["errors"] == 0 and got[5]["label"] is None
