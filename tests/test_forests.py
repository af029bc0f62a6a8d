"""Random forests: equal rows count as one cell, and the way rows are dealt changes nothing."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from payrisk.operators import forests

FEATURES = ["a", "b", "c"]


def test_equal_rows_are_drawn_and_counted_once(spark, monkeypatch):
    rows = spark.range(30_000).select(F.col("id").alias("seq"), (F.col("id") % 20).cast("double").alias("a"),
                                      (F.col("id") % 7).cast("double").alias("b"), F.lit(3.0).alias("c"))
    rows = rows.withColumn("label", ((F.col("a") > 12) & (F.col("b") <= 2)).cast("double"))
    cells, keep = [], forests.written
    monkeypatch.setattr(forests, "written", lambda df, name: cells.append(keep(df, name)) or cells[-1])
    parameters = RandomForestClassifier(numTrees=9, maxDepth=6, maxBins=32, seed=3)
    first, second = (forests.fit_random_forest(rows.repartition(n), FEATURES, parameters) for n in (1, 7))
    assert cells[1].agg(F.sum("cells")).first()[0] == 20 * 7
    trees = [model.toDebugString.split("\n", 1)[1] for model in (first, second)]
    assert trees[0] == trees[1] and first.getNumTrees == 9
    scored = first.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    assert scored.filter("prediction <> label").isEmpty()


def test_the_best_cut_has_the_largest_gain():
    random = np.random.default_rng(1)
    total, frauds = np.zeros((2, 5, 2, 6), int)
    for node, bad, *bins in zip(random.integers(0, 5, 200), random.integers(0, 2, 200), *random.integers(0, 6, (2, 200))):
        total[node, [0, 1], bins] += 1
        frauds[node, [0, 1], bins] += bad
    found = forests.best_cuts(total, frauds)

    def gini(n, bad):
        return 1 - (bad / n) ** 2 - (1 - bad / n) ** 2

    for node in range(5):
        n, bad = total[node, 0].sum(), frauds[node, 0].sum()
        gains = []
        for feature in range(2):
            for cut in range(1, 6):
                low, low_bad = total[node, feature, :cut].sum(), frauds[node, feature, :cut].sum()
                if 0 < low < n:
                    gains.append(gini(n, bad) - low / n * gini(low, low_bad) - (1 - low / n) * gini(n - low, bad - low_bad))
        assert np.isclose(found["gain"][node], max(gains))


def test_cuts_lie_between_values():
    assert forests.cut_values(np.array([4, 1, 1, 2]), 8).tolist() == [1.5, 3.0]
    assert forests.cut_values(np.array([5.0, 5.0]), 8).tolist() == [5.0]
    cuts = forests.cut_values(np.arange(1000.0), 10)
    assert len(cuts) == 9 and np.ptp(np.diff(cuts)) <= 1
