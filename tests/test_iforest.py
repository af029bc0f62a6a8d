"""The isolation forest: planted outliers, contamination share, determinism, prefixes, persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payrisk.operators import iforest as ifo
from payrisk.sinks.models import ModelRegistry

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(2000, 3))
    X[:5] += 9.0  # five planted outliers
    pdf = pd.DataFrame(X, columns=FEATURES)
    pdf.insert(0, "seq", np.arange(len(pdf)))
    return spark.createDataFrame(pdf)


def test_planted_outliers_rank_first(points):
    forest = ifo.fit_forest(points, FEATURES, ifo.ForestParams(100, "auto", 1.0, 0.0025, 42))
    scored = ifo.score(points, forest).orderBy("anomaly_score").limit(5).collect()
    assert {r["seq"] for r in scored} == set(range(5))
    share = ifo.score(points, forest).agg(F.avg("prediction")).first()[0]
    assert abs(share - 0.0025) <= 1.0 / 2000


def test_every_row_can_join_a_tree():
    keys = np.random.default_rng(3).integers(-1 << 62, 1 << 62, 20_000)
    joined = np.zeros(len(keys), int)
    per_tree = np.zeros(300, int)
    for rows, trees in ifo.draw_trees(keys, 42, 300, 0.02):
        np.add.at(joined, rows, 1)
        np.add.at(per_tree, trees, 1)
    assert (joined > 0).mean() > 0.99 and abs(joined.mean() - 6) < 0.1
    assert abs(per_tree - 400).max() < 120  # six standard deviations


def test_results_ignore_partitioning(points):
    p = ifo.ForestParams(50, "auto", 1.0, 0.01, 3)
    a = ifo.fit_forest(points, FEATURES, p)
    b = ifo.fit_forest(points.repartition(7), FEATURES, p)
    sa = ifo.score(points, a).select("seq", "anomaly_score")
    sb = ifo.score(points, b).select("seq", F.col("anomaly_score").alias("other"))
    assert sa.join(sb, "seq").filter(F.col("anomaly_score") != F.col("other")).count() == 0


def test_small_forest_is_prefix_of_large(points):
    small, psi, _ = ifo.fit_nodes(points, FEATURES, ifo.ForestParams(20, "auto", 1.0, 0.01, 9))
    large, _, _ = ifo.fit_nodes(points, FEATURES, ifo.ForestParams(60, "auto", 1.0, 0.01, 9))
    head = large[large["tree"] < 20].sort_values(["tree", "node"]).reset_index(drop=True)
    assert psi == 256
    pd.testing.assert_frame_equal(small.sort_values(["tree", "node"]).reset_index(drop=True), head)


def test_feature_share_limits_split_features(points):
    nodes, _, _ = ifo.fit_nodes(points, FEATURES, ifo.ForestParams(30, "auto", 0.6, 0.01, 1))
    used = nodes[nodes["feature"] >= 0].groupby("tree")["feature"].nunique()
    assert used.max() <= 1  # floor(0.6 x 3) = 1 feature per tree


def test_score_matches_brute_force_walk(points):
    params = ifo.ForestParams(10, "auto", 1.0, 0.01, 4)
    nodes, psi, depth = ifo.fit_nodes(points, FEATURES, params)
    forest = ifo.Forest.from_nodes(nodes, params, FEATURES, psi, depth, 0.0)
    table = {(int(r.tree), int(r.node)): r for r in nodes.itertuples()}
    X = points.toPandas().sort_values("seq")[FEATURES].to_numpy()
    c = ifo.average_path_length(np.array([psi]))[0]
    expected = []
    for x in X:
        total = 0.0
        for tree in range(10):
            r = table[(tree, 0)]
            while r.feature >= 0:
                r = table[(tree, r.left if x[r.feature] <= r.cut else r.right)]
            total += r.value
        expected.append(-2.0 ** (-(total / 10) / c))
    got = ifo.score(points, forest).select("seq", "raw_score").toPandas().sort_values("seq")["raw_score"].to_numpy()
    np.testing.assert_allclose(got, np.array(expected), rtol=1e-12)


def test_registry_round_trip(spark, points, tmp_path):
    nodes, psi, depth = ifo.fit_nodes(points, FEATURES, ifo.ForestParams(10, "auto", 1.0, 0.01, 4))
    forest = ifo.Forest.from_nodes(nodes, ifo.ForestParams(10, "auto", 1.0, 0.01, 4), FEATURES, psi, depth, -0.1)
    reg = ModelRegistry(spark, str(tmp_path / "models"))
    v1 = reg.save_forest("m", forest, spark.createDataFrame(nodes, ifo.NODE_SCHEMA), None, {"recall": 0.5})
    v2 = reg.save_forest("m", forest, spark.createDataFrame(nodes, ifo.NODE_SCHEMA), None, {"recall": 0.6})
    assert (v1, v2) == (1, 2)
    back, _, manifest = reg.load_forest("m")
    assert manifest["metrics"] == {"recall": 0.6} and back.offset == -0.1
    a = ifo.score(points, forest).select("seq", "anomaly_score")
    b = ifo.score(points, back).select("seq", F.col("anomaly_score").alias("b"))
    assert a.join(b, "seq").filter(F.col("anomaly_score") != F.col("b")).count() == 0
    assert reg.describe().count() == 2


def test_average_path_length():
    c = ifo.average_path_length(np.array([0, 1, 2, 256]))
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert abs(c[3] - (2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-9


def test_sql_function_matches_score(spark, points):
    forest = ifo.fit_forest(points, FEATURES, ifo.ForestParams(10, "auto", 1.0, 0.01, 4))
    ifo.register_sql_function(spark, forest, "forest_score")
    points.createOrReplaceTempView("points")
    via_sql = spark.sql("SELECT seq, forest_score(a, b, c) AS s FROM points")
    direct = ifo.score(points, forest).select("seq", "anomaly_score")
    diff = via_sql.join(direct, "seq").select(F.max(F.abs(F.col("s") - F.col("anomaly_score")))).first()[0]
    assert diff < 1e-12


def test_bounded_walk_is_exact_up_to_its_limit(points):
    params = ifo.ForestParams(30, "auto", 1.0, 0.01, 4)
    nodes, psi, depth = ifo.fit_nodes(points, FEATURES, params)
    forest = ifo.Forest.from_nodes(nodes, params, FEATURES, psi, depth)
    X = np.random.default_rng(1).normal(size=(60_000, 3))
    X[7, 1] = np.nan
    every = forest.path_lengths(X, [10, 30])
    limits = np.quantile(every, 0.05, axis=0)
    np.testing.assert_array_equal(forest.short_path_lengths(X, [10, 30], limits), np.where(every <= limits, every, np.inf))
    walked = []
    forest.path_lengths = lambda rows, ks: walked.append(len(rows)) or ifo.Forest.path_lengths(forest, rows, ks)
    forest.short_path_lengths(X, [10, 30], limits)
    assert sum(walked) < len(X) / 2


@pytest.mark.parametrize("share", [0.01, 0.0001])
def test_offset_and_flags_equal_those_of_all_scores(points, monkeypatch, share):
    params = ifo.ForestParams(30, "auto", 1.0, 0.02, 4)
    every = ifo.fit_forest(points, FEATURES, params)
    monkeypatch.setattr(ifo, "LIMIT_ROWS", 500)
    if share < params.contamination / 10:  # limits that turn out too short: all rows are walked
        monkeypatch.setattr(ifo, "short_path_limits", lambda *_: [1.0])
    assert ifo.forest_offset(points, every, params.contamination) == every.offset
    flags = ifo.score_flagged(points, every).select("seq", "prediction", "anomaly_score").orderBy("seq").collect()
    wanted = ifo.score(points, every).orderBy("seq").collect()
    assert [(r.seq, r.prediction, r.anomaly_score) for r in flags] == [
        (r.seq, r.prediction, r.anomaly_score if r.prediction else None) for r in wanted]
    assert sum(r.prediction for r in flags) > 10


def test_rows_close_together_share_a_part(spark, points, monkeypatch):
    monkeypatch.setattr(ifo, "ROWS_TOGETHER", 250)
    dealt = ifo.dealt_by_position(points, points, FEATURES)
    rows = dealt.withColumn("part", F.spark_partition_id())
    assert dealt.exceptAll(points).count() == 0 and dealt.count() == points.count()
    sizes = [r["count"] for r in rows.groupBy("part").count().collect()]
    assert len(sizes) == -(-points.count() // 250) and max(sizes) < 2 * 250
    spread = rows.groupBy("part").agg(F.var_pop("a").alias("v")).agg(F.avg("v")).first()[0]
    assert spread < 0.7 * points.agg(F.var_pop("a")).first()[0]
    same = ifo.dealt_by_position(points.withColumns({f: F.lit(1.0) for f in FEATURES}), points.withColumns({f: F.lit(1.0) for f in FEATURES}), FEATURES)
    assert same.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2 * 250


def test_offset_keeps_only_short_paths(points, monkeypatch):
    forest = ifo.fit_forest(points, FEATURES, ifo.ForestParams(30, "auto", 1.0, 0.02, 4))
    monkeypatch.setattr(ifo, "LIMIT_ROWS", 500)
    kept, offsets = [], ifo.score_offsets
    monkeypatch.setattr(ifo, "score_offsets", lambda short, *rest: kept.append(short.count()) or offsets(short, *rest))
    assert ifo.forest_offset(points, forest, 0.02) == forest.offset
    assert kept[0] < points.count() / 5


def test_close_rows_walk_together(points):
    forest = ifo.fit_forest(points, FEATURES, ifo.ForestParams(30, "auto", 1.0, 0.02, 4))
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 3))
    X = rng.permutation(np.repeat(centres, 500, axis=0)) + rng.normal(scale=1e-7, size=(20_000, 3))
    alone, walk = [], forest._walk_together
    forest._walk_together = lambda low, high, first, nodes: alone.append(
        (~np.isnan(forest.arrays["cut"][nodes])).sum() if len(low) >= X.size else 0) or walk(low, high, first, nodes)
    found = forest.path_lengths(X, [30])
    assert 0 < len(alone) and sum(alone) < 0.05 * len(X) * 30
    near = np.argmin(((X[:200, None] - centres) ** 2).sum(axis=2), axis=1)
    assert (found[:200] == forest.path_lengths(centres, [30])[near]).mean() > 0.95


def test_forests_grown_in_one_pass_equal_those_grown_alone(points, tmp_path):
    params = [ifo.ForestParams(12, "auto", 1.0, 0.01, 9), ifo.ForestParams(7, "900", 0.7, 0.01, 9), ifo.ForestParams(12, "auto", 1.0, 0.01, 3)]
    together = ifo.fit_nodes_of_all(points, FEATURES, params, path=str(tmp_path / "nodes"))
    forests = [ifo.Forest.from_nodes(nodes, p, FEATURES, psi, depth) for p, (nodes, psi, depth) in zip(params, together)]
    for p, forest in zip(params, forests):
        nodes, psi, depth = ifo.fit_nodes(points, FEATURES, p)
        assert forest.same_trees(ifo.Forest.from_nodes(nodes, p, FEATURES, psi, depth))
    assert not forests[0].same_trees(forests[2])
