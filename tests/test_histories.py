"""Account histories, threshold curves and message parsing against plain Python, on rows made up for the tests."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import evaluate as ev
from payrisk.operators import histories
from payrisk.plans import requests
from payrisk.schema import ANOMALY_FEATURES
from payrisk.sources.messages import decode_messages

NAN = float("nan")


@pytest.fixture(scope="module")
def rows():
    """One account takes part in half of all rows; steps repeat, and some values are missing."""
    random = np.random.default_rng(5)
    found = []
    for seq in range(600):
        accounts = [("hot" if random.random() < 0.5 else f"C{random.integers(40)}") for _ in range(2)]
        found.append((seq * 3, None if seq % 97 == 0 else int(random.integers(0, 12)), str(random.choice(["TRANSFER", "CASH_OUT", "PAYMENT"])),
                      (None, NAN, 0.0)[seq % 3] if seq % 10 == 0 else float(random.integers(1, 90)), accounts[0],
                      None if seq % 89 == 0 else accounts[1], int(seq % 7 == 0)))
    return found


@pytest.fixture(scope="module")
def payments(spark, rows):
    return spark.createDataFrame(rows, "seq long, step int, type string, amount double, nameOrig string, nameDest string, isFraud int").repartition(4)


def number(x):
    return x is not None and x == x


@pytest.mark.parametrize("piece_rows", [20, 1 << 20])
def test_receiver_history(payments, rows, piece_rows):
    seen, want = {}, {}
    for seq, step, _, amount, _, receiver, _ in sorted((r for r in rows if r[1] is not None and r[5]), key=lambda r: (r[1], r[0])):
        steps, amounts = seen.setdefault(receiver, ([], []))
        mean = sum(amounts) / len(amounts) if amounts else 0
        want[seq] = (step - steps[-1] if steps else None, amount / mean if number(amount) and mean else None)
        steps.append(step)
        amounts += [amount] if number(amount) else []
    got = {r.seq: (r.time_delta, r.volume_ratio) for r in histories.receiver_history(payments, piece_rows).collect()}
    assert got.keys() == want.keys()
    for seq, (delta, ratio) in want.items():
        assert got[seq][0] == delta and got[seq][1] == (None if ratio is None else pytest.approx(ratio))


@pytest.mark.parametrize("piece_rows", [20, 1 << 20])
def test_cash_outs_after_transfers(payments, rows, piece_rows):
    placed = sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1], r[0]))
    want = {}
    for account in {r[5] for r in placed if r[2] == "TRANSFER" and r[5]}:
        into = [(i, r) for i, r in enumerate(placed) if r[2] == "TRANSFER" and r[5] == account]
        out = [(i, r) for i, r in enumerate(placed) if r[2] == "CASH_OUT" and r[4] == account and i > into[0][0]]
        gaps = [r[1] - t[1] for i, r in out for j, t in into if j < i]
        want[account] = (len(into), sum(r[3] for _, r in into if number(r[3])), sum(r[6] for _, r in into), len(out),
                         sum(r[3] for _, r in out if number(r[3])), min(gaps, default=None))
    assert {r[0]: tuple(r[1:]) for r in histories.cash_out_after_transfer(payments, piece_rows).collect()} == want


@pytest.mark.parametrize("range_rows", [3, 1 << 20])
def test_threshold_curve(spark, range_rows):
    random = np.random.default_rng(3)
    scores, frauds = np.round(random.normal(size=400), 1), random.integers(0, 2, 400)
    frame = spark.createDataFrame(list(zip(scores.tolist(), frauds.tolist())) + [(None, 1)], "anomaly_score double, isFraud int")
    got = sorted(map(tuple, ev.threshold_curve(frame, range_rows=range_rows).collect()))
    assert [r[0] for r in got] == sorted(set(scores.tolist()))
    for threshold, flagged, tp, fp, recall, false_rate, precision, f1 in got:
        caught = frauds[scores <= threshold]
        assert (flagged, tp, fp) == (len(caught), caught.sum(), len(caught) - caught.sum())
        assert (recall, false_rate, precision) == pytest.approx((tp / frauds.sum(), fp / (400 - frauds.sum()), tp / flagged))
        assert f1 == pytest.approx(2 * precision * recall / (precision + recall) if tp else 0)
    assert ev.threshold_curve(frame.limit(0)).count() == 0


def test_spread_of_missed_frauds(spark):
    frame = spark.createDataFrame([(i / 10, 1, 0) for i in range(41)] + [(-1.0, 1, 1), (9.0, 0, 0)], "anomaly_score double, isFraud int, prediction int")
    got = sorted(ev.missed_score_spread(frame).collect())
    assert len(got) == 20 and sum(r["rows"] for r in got) == 41 and {(r.q1, r.median, r.q3) for r in got} == {(1.0, 2.0, 3.0)}
    assert ev.missed_score_spread(frame.where("prediction = 1")).count() == 0


def test_only_one_whole_json_object_is_a_message(spark):
    # Deliberately corrupted payloads, made up for this test.
    good = ['{"amount":1.5}', ' {"amount":1.5, "type": "]\\"}"}\n', '{"amount":1.5,"amount":1.5}']
    bad = ['{"amount":1.5}] trailing }', '{"amount":1.5}],[{"amount":2}', '{"amount":1.5},{"amount":2}', '{"amount":1.5}{"amount":2}', '[{"amount":1.5}]',
           "", "1.5", '"text"', '{"amount":1.5', '{"amount":1.5},"x"', "null"]
    frame = spark.createDataFrame([(0, i, bytearray(t.encode())) for i, t in enumerate(good + bad)], "partition int, offset long, value binary")
    decoded = decode_messages(frame)
    got = {r.offset: (r.parse_ok, r.amount) for r in decoded.collect()}
    assert [got[i] for i in range(len(got))] == [(True, 1.5)] * len(good) + [(False, None)] * len(bad)
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "from_json" not in decoded.select("timestamp")._jdf.queryExecution().optimizedPlan().toString()


def test_absent_request_features_become_zero(spark, sf001):
    checked = {r.request_id: r for r in requests.validate_requests(spark, sf001).collect()}
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{sf001}/score_requests.parquet").collect()}
    got = requests.zero_filled_features(spark, sf001).collect()
    assert {r.request_id for r in got} == {i for i, r in checked.items() if r.parsed and not r.wrong_type}
    for row in got:
        body = json.loads(bodies[row.request_id])
        assert row.filled == checked[row.request_id].missing and all(row[f] == 0 for f in row.filled)
        assert all(row[f] == float(body[f]) for f in ANOMALY_FEATURES if f in body and not (f.startswith("type_") and "type" in body))
        assert "type" not in body or [f for f in ANOMALY_FEATURES if f.startswith("type_") and row[f]] == [
            f"type_{body['type']}"][:f"type_{body['type']}" in ANOMALY_FEATURES]
