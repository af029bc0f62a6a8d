"""Exact quantiles against NumPy: heavy ties, tiny groups, brackets narrowed several times and missed ranks."""

import math

import numpy as np
import pytest

from payrisk.operators import quantiles as qu

QS = [0.0, 0.001, 0.25, 0.5, 0.75, 0.95, 1.0]


def check(spark, columns, by=None):
    names = list(columns)
    rows = [tuple(None if x is None else x.item() if hasattr(x, "item") else x for x in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == by else 'double'}" for c in names))
    got = qu.quantiles(df, [c for c in names if c != by], QS, by=[by] if by else None).collect()
    groups = {g for g in columns[by] if g is not None} if by else {None}
    want = {}
    for group in groups:
        for c in names:
            kept = [v for i, v in enumerate(columns[c]) if c != by and v is not None and not math.isnan(v)
                    and (by is None or columns[by][i] == group)]
            if kept:
                want.update({(group, c, q): (len(kept), np.quantile(kept, q)) for q in QS})
    assert {(r[by] if by else None, r["column"], r["q"]) for r in got} == set(want)
    for r in got:
        n, value = want[r[by] if by else None, r["column"], r["q"]]
        assert r["n"] == n and math.isclose(r["value"], value, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("limit", [10_000, 5])
def test_quantiles_equal_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(qu, "SORTED_VALUES", limit)  # with 5, brackets are narrowed several times
    monkeypatch.setattr(qu, "ACCURACY", 10_000 if limit > 5 else 400)
    rng = np.random.default_rng(3)
    check(spark, {"spread": rng.lognormal(3, 4, 6000), "tied": np.where(rng.random(6000) < 0.7, 0.0, rng.normal(size=6000)),
                  "constant": np.full(6000, 2.5), "empty": [None] * 6000, "holes": np.where(rng.random(6000) < 0.5, np.nan, 1e300)})


def test_quantiles_by_group(spark):
    rng = np.random.default_rng(4)
    groups = ["one"] + ["two"] * 2 + [None] * 3 + ["many"] * 500
    check(spark, {"g": groups, "x": rng.normal(size=506), "y": [None] + list(rng.integers(0, 3, 505).astype(float))}, by="g")


def test_missed_rank_is_searched_again():
    assert qu._resolve(qu.Bracket(5.0, 6.0, 1), (10, None), 4.0, 20) == qu.Bracket(-math.inf, 6.0, 10.0)
    assert qu._resolve(qu.Bracket(5.0, 6.0, 1), (10, None), 12.0, 20) == qu.Bracket(5.0, math.inf, 10.0)


def test_values_stay_in_their_tasks(spark):
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, v double")
    brackets = spark.createDataFrame([("a", 0.5), ("b", 1.5)], "g string, low double")
    plan = qu._with_brackets(values, brackets, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_quantiles_from_the_smallest_values(spark):
    values = np.random.default_rng(5).normal(size=5000)
    smallest = spark.createDataFrame([(float(v),) for v in np.sort(values)[:300]], "v double")
    got = qu.quantiles(smallest, ["v"], [0.0, 0.01, 0.05], total=5000).collect()
    assert [r["value"] for r in got] == pytest.approx(list(np.quantile(values, [0.0, 0.01, 0.05])), rel=1e-12)
