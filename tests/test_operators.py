"""Operators on small tables built here, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from payrisk.functions import columns as fc
from payrisk.operators import evaluate as ev
from payrisk.operators import features as fe
from payrisk.operators import monitoring as mo
from payrisk.operators import quality as qa
from payrisk.operators import sampling as sa
from payrisk.operators import supervised as su
from payrisk.schema import PAYMENTS_SCHEMA
from payrisk.sources import messages as msg

NAN = float("nan")


def payments(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def row(seq, step=1, type_="PAYMENT", amount=100.0, orig="C1", ob=1000.0, nb=900.0, dest="M1", od=0.0, nd=0.0,
        fraud=0, flagged=0):
    return (seq, step, type_, amount, orig, ob, nb, dest, od, nd, fraud, flagged)


def test_derived_features_parity_row(spark):
    df = payments(spark, [row(1, 1, "TRANSFER", 180000.0, "C1", 500000.0, 320000.0, "C2", 10000.0, 190000.0)])
    r = df.select(*[v.alias(k) for k, v in fc.derived_features().items()]).first()
    assert r["origin_balance_diff"] == 180000.0
    assert r["dest_balance_diff"] == 180000.0
    assert math.isclose(r["amount_balance_ratio"], 180000.0 / 500001.0)
    assert r["account_drained"] == 0 and r["high_value_txn"] == 0


def test_derived_features_odd_rows(spark):
    df = payments(spark, [row(1, amount=NAN, ob=-1.0, nb=0.0), row(2, amount=None, nb=None),
                          row(3, amount=200000.01)])
    got = {r["seq"]: r for r in df.select("seq", *[v.alias(k) for k, v in fc.derived_features().items()]).collect()}
    assert got[1]["amount_balance_ratio"] is None  # divisor 0
    assert got[1]["account_drained"] == 1 and got[1]["high_value_txn"] == 0
    assert got[2]["account_drained"] == 0 and got[2]["high_value_txn"] == 0
    assert got[3]["high_value_txn"] == 1


def test_valid_and_incomplete(spark):
    df = payments(spark, [row(1, amount=-1.0), row(2, ob=None), row(3, type_="transfer"), row(4, amount=0.0),
                          row(5, step=None), row(6, amount=NAN), row(7, type_="DEBIT ")])
    kept = sorted(r["seq"] for r in qa.valid_transactions(df).collect())
    assert kept == [4, 5, 6]
    marked = {r["seq"]: (r["kept"], r["reason"]) for r in qa.mark_incomplete(df).collect()}
    assert marked[5] == (False, "step") and marked[6] == (False, "amount") and marked[2] == (False, "oldbalanceOrg")
    assert marked[4] == (True, None)


def test_dedupe_keeps_first_and_nan_equal(spark):
    df = payments(spark, [row(5, amount=NAN), row(2, amount=NAN), row(3, orig="C9"), row(4), row(1)])
    kept = sorted(r["seq"] for r in qa.dedupe_records(df).collect())
    assert kept == [1, 2, 3]


def test_dedupe_hashes_its_groups_and_keeps_negative_zero(spark):
    df = payments(spark, [row(3, amount=0.0), row(2, amount=-0.0), row(5, dest="M7", amount=-0.0), row(4, dest="M7", amount=0.0)])
    kept = qa.dedupe_records(df)
    assert {r["seq"]: str(r["amount"]) for r in kept.collect()} == {2: "-0.0", 4: "0.0"}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_filling_reads_distinct_payments_once(spark):
    filled = su.filled_rows(payments(spark, [row(1), row(2, amount=None), row(3)]))
    assert "Aggregate(keys=[step" not in filled._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct_payments" in "".join(filled.inputFiles())
    assert filled.count() == 2


def test_forward_fill_across_ranges(spark):
    rows = [row(i, amount=None if i % 3 else float(i), dest=None if i % 2 else f"M{i}") for i in range(1, 40)]
    df = payments(spark, rows)
    got = {r["seq"]: r for r in qa.forward_fill(df, "seq", ["amount", "nameDest"], rows_per_range=7).collect()}
    last_amount, last_dest = None, None
    for i in range(1, 40):
        last_amount = float(i) if i % 3 == 0 else last_amount
        last_dest = f"M{i}" if i % 2 == 0 else last_dest
        assert got[i]["amount"] == last_amount and got[i]["nameDest"] == last_dest


def test_type_dummies_and_severity(spark):
    df = spark.createDataFrame([("CASH_IN", -0.81), ("TRANSFER", -0.8), ("transfer", -0.4), (None, -0.39)],
                               "type string, s double")
    out = df.select(*[v.alias(k) for k, v in fc.type_dummies().items()], fc.severity("s").alias("sev")).collect()
    assert [r["sev"] for r in out] == ["HIGH", "MEDIUM", "LOW", "LOW"]
    assert [r["type_TRANSFER"] for r in out] == [0.0, 1.0, 0.0, 0.0]


def test_decode_kinds(spark):
    payloads = ['{"step": 1.0, "amount": "5", "type": "TRANSFER", "other": 1}', '{"step": 3, "amount": 5}',
                'not json', '[1, 2]', '{"step": 3000000000, "type": 7, "timestamp": "2026-04-01T00:00:00Z"}']
    df = spark.createDataFrame([(i, i, bytearray(p.encode())) for i, p in enumerate(payloads)],
                               "partition int, offset bigint, value binary")
    got = {r["offset"]: r for r in msg.decode_messages(df).collect()}
    assert got[0]["parse_ok"] and got[0]["step"] is None and got[0]["amount"] is None and got[0]["type"] == "TRANSFER"
    assert got[1]["step"] == 3 and got[1]["amount"] == 5.0
    assert not got[2]["parse_ok"] and not got[3]["parse_ok"] and got[3]["step"] is None
    assert got[4]["step"] is None and got[4]["type"] is None and got[4]["event_time"] is not None


def test_metrics_from_counts(spark):
    # Confusion counts of two forests on 20,000 test rows.
    counts = spark.createDataFrame([("baseline", 1, 15, 25, 19959), ("tuned", 3, 99, 23, 19875)],
                                   "predictor string, tp long, fp long, fn long, tn long")
    m = {r["predictor"]: r for r in ev.binary_metrics(counts).collect()}
    assert round(m["baseline"]["accuracy"], 4) == 0.998 and m["baseline"]["precision"] == 0.0625
    assert round(m["baseline"]["recall"], 6) == 0.038462 and round(m["baseline"]["f1"], 6) == 0.047619
    assert round(m["tuned"]["f1"], 6) == 0.046875
    rep = {(r["predictor"], r["label"]): r for r in ev.classification_report(counts).collect()}
    assert round(rep[("baseline", "macro avg")]["precision"], 2) == 0.53
    assert round(rep[("tuned", "macro avg")]["recall"], 2) == 0.56
    t = ev.tradeoff(ev.binary_metrics(counts), "baseline", "tuned").first()
    assert round(t["recall_change"], 6) == 0.076923 and t["fp_increase"] == 84 and t["fp_acceptable"] and t["promote"]


def test_zero_denominators(spark):
    counts = spark.createDataFrame([("empty", 0, 0, 0, 0)], "predictor string, tp long, fp long, fn long, tn long")
    r = ev.binary_metrics(counts).first()
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0, 0.0)


def test_stratified_split_exact_and_partition_free(spark):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "seq long, isFraud int")
    a = sa.stratified_split(df, "isFraud", "seq", 0.2, 7, buckets=64)
    b = sa.stratified_split(df.repartition(13), "isFraud", "seq", 0.2, 7, buckets=64)
    counts = {(r["isFraud"], r["split"]): r["count"] for r in a.groupBy("isFraud", "split").count().collect()}
    frauds = sum(1 for _, y in rows if y == 1)
    assert counts[(1, "test")] == math.floor(0.2 * frauds + 0.5)
    assert counts[(0, "test")] == math.floor(0.2 * (5000 - frauds) + 0.5)
    assert a.filter("split = 'test'").select("seq").exceptAll(b.filter("split = 'test'").select("seq")).count() == 0


def test_sample_rows_exact(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq")
    s1 = {r["seq"] for r in sa.sample_rows(df, 100, "seq", 3).collect()}
    s2 = {r["seq"] for r in sa.sample_rows(df.repartition(7), 100, "seq", 3).collect()}
    assert len(s1) == 100 and s1 == s2
    assert sa.sample_rows(df, 5000, "seq", 3).count() == 1000


def test_counter_rate_with_reset(spark):
    # Counter samples every 10 s; the process restarts at t=40 s.
    vals = [(0, 0.0), (10, 10.0), (20, 20.0), (30, 30.0), (40, 5.0), (50, 15.0)]
    df = spark.createDataFrame([("x_total", "h:1", t, v) for t, v in vals], "series string, instance string, t long, value double")
    df = df.withColumn("ts", F.timestamp_seconds("t")).drop("t")
    got = {r["ts"].timestamp(): r["rate"] for r in mo.counter_rate(df).collect()}
    base = min(got)
    assert math.isclose(got[base], 1.0)  # first rate at t=10 s
    # At t=50 s: increases at 0<..: 10, 10, 10, 5 (reset), 10 within (−10, 50] → 45 over 50 s.
    assert math.isclose(got[base + 40], 45.0 / 50.0)
    assert all(v >= 0 for v in got.values())


def test_latest_status_tie_is_unhealthy(spark):
    df = spark.createDataFrame([("i1", "kafka", True, 5.0), ("i1", "kafka", False, 5.0), ("i1", "model", True, 4.0),
                                ("i2", "kafka", True, 1.0)], "instance string, name string, healthy boolean, last_check double")
    got = {(r["instance"], r["name"]): (r["healthy"], r["all_healthy"]) for r in mo.latest_status(df).collect()}
    assert got[("i1", "kafka")] == (False, False) and got[("i1", "model")] == (True, False)
    assert got[("i2", "kafka")] == (True, True)


def test_merge_alerts_idempotent(spark):
    from payrisk.schema import ALERT_SCHEMA
    docs = [("a1", "t1", "", "2026-01-01T00:00:02Z", "TRANSFER", 1.0, 1.0, 0.0, 0.0, 1.0, 1, -0.5, "MEDIUM"),
            ("a0", "t1", "", "2026-01-01T00:00:01Z", "TRANSFER", 1.0, 1.0, 0.0, 0.0, 1.0, 1, -0.5, "MEDIUM"),
            ("a2", "unknown", "", "2026-01-01T00:00:01Z", "CASH_OUT", 1.0, 1.0, 0.0, 0.0, 1.0, 1, -0.9, "HIGH"),
            ("a3", "unknown", "", "2026-01-01T00:00:01Z", "CASH_OUT", 1.0, 1.0, 0.0, 0.0, 1.0, 1, -0.9, "HIGH")]
    df = spark.createDataFrame(docs, ALERT_SCHEMA)
    merged = {r["alert_id"]: r["copies"] for r in mo.merge_alerts(df).collect()}
    assert merged == {"a0": 2, "a2": 1, "a3": 1}


def test_vocabulary_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("a ",)], "type string")
    vocab = [r["value"] for r in fe.fit_vocabulary(df, "type").orderBy("code").collect()]
    assert vocab == ["B", "a", "a ", "b"]


def test_csv_round_trip(spark, tmp_path):
    from payrisk.schema import TRANSACTION_SCHEMA
    from payrisk.sources.tables import read_csv, write_table
    df = payments(spark, [row(1), row(2, amount=None, type_=" TRANSFER")]).drop("seq")
    path = str(tmp_path / "tx.csv")
    write_table(df, path, "csv")
    back = read_csv(spark, path, TRANSACTION_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "missing.csv"), TRANSACTION_SCHEMA).count()
