"""Random forests for fraud, grown on tables of any size.

Trees see features as bin numbers only, so rows with equal bins and label are
counted into one cell: a table grows much faster than its cells. Each tree draws
a cell's rows with replacement; the sum of many rows' draws has a known law, so
one draw per cell does for all of them. The cells are written once.

All trees grow together, one level at a time. Every task walks its cells down
the trees grown so far and counts their rows by node, feature and bin; Spark adds
the counts up, and each node takes the cut with the largest gain. The forest
depends on the rows alone, not on the cluster or on how the rows are dealt.

Parameters come from an MLlib estimator, and the result is an MLlib model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.partitioning import dealt_for_training
from payrisk.operators.sampling import sample_rows
from payrisk.session import run_dir, written

CELLS_TOGETHER = 1 << 15
CELLS = "cells int, bins binary, fraud binary, draws binary"
# Nodes whose counts one task holds together, and nodes whose counts are added up together.
NODES_AT_ONCE, NODES_TOGETHER = 40_000, 128
COUNTS = "tree int, part int, cell binary, total binary, frauds binary"
CUTS = "node long, total long, frauds long, gain double, feature int, bin int, left_total long, left_frauds long"

def cut_values(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 cuts midway between neighbouring values, with about equally many values between them.

    A column with a single value is cut at that value.
    """
    distinct, counts = np.unique(np.clip(values.astype(float), -1e308, 1e308), return_counts=True)
    if len(distinct) == 1:
        return distinct
    middles = np.unique(distinct[:-1] / 2 + distinct[1:] / 2)
    if len(middles) < bins:
        return middles
    step = target = len(values) / bins
    below, cuts = np.cumsum(counts).tolist(), []
    for i, middle in enumerate(middles.tolist()):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            cuts.append(middle)
            target += step
    return np.array(cuts[:bins - 1])


def _cells(rows: DataFrame, features: list[str], label: str, cuts: list[np.ndarray], trees: int, seed: int) -> DataFrame:
    """Blocks of cells: their bins, their label and, tree after tree, how often each tree draws one of their rows."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for first in range(0, batch.num_rows, CELLS_TOGETHER):
                fraud, count, *bins = (c.to_numpy(zero_copy_only=False) for c in batch.slice(first, CELLS_TOGETHER).columns)
                draws = random.poisson(count[:, None], (len(count), trees)).T
                data = (np.stack(bins, axis=1), fraud, draws.astype(np.min_scalar_type(draws.max())))
                yield pa.RecordBatch.from_arrays([pa.array([len(count)], pa.int32()), *[pa.array([d.tobytes()], pa.binary()) for d in data]],
                                                 [c.split()[0] for c in CELLS.split(", ")])

    names = [f"b{i}" for i in range(len(features))]
    # A value equal to a cut belongs below it, and the bucketizer puts it above: its limits are the next larger numbers.
    placed = Bucketizer(inputCols=features, outputCols=names, splitsArray=[[-np.inf, *np.nextafter(c, np.inf).tolist(), np.inf] for c in cuts]).transform(rows)
    cell = F.struct((F.col(label) == 1).alias("fraud"), *[F.col(n).cast("smallint").alias(n) for n in names])
    counted = written(placed.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("count")), "cells")
    return dealt_for_training(counted, "cell").select("cell.fraud", "count", *[f"cell.{n}" for n in names]).mapInArrow(draw, CELLS)


class _Trees:
    """The nodes of all trees, level after level; the first ones are the roots."""

    def __init__(self, trees: int):
        self.tree = np.arange(trees)
        self.feature, self.bin, self.left = np.zeros(trees, int), np.full(trees, np.iinfo(np.int16).max, np.int16), np.arange(trees)
        self.total, self.frauds, self.gain = np.zeros(trees, int), np.zeros(trees, int), np.full(trees, -1.0)
        self.levels = [0]

    def split(self, cuts: pd.DataFrame) -> np.ndarray:
        """Gives each node in ``cuts`` its counts and, where a cut gains something, two children; returns the children that hold both classes."""
        at = cuts["node"].to_numpy()
        self.total[at], self.frauds[at] = cuts["total"], cuts["frauds"]
        cuts = cuts[cuts["gain"] > 0]
        at, first = cuts["node"].to_numpy(), len(self.tree)
        self.feature[at], self.bin[at], self.gain[at] = cuts["feature"], cuts["bin"], cuts["gain"]
        self.left[at] = first + 2 * np.arange(len(at))
        pair = [np.stack([cuts[f"left_{c}"], cuts[c] - cuts[f"left_{c}"]], axis=1).ravel() for c in ("total", "frauds")]
        new = np.arange(first, first + 2 * len(at))
        self.levels.append(first)
        for name, values in {"tree": np.repeat(self.tree[at], 2), "feature": 0 * new, "bin": np.full(len(new), np.iinfo(np.int16).max, np.int16),
                             "left": new, "total": pair[0], "frauds": pair[1], "gain": np.full(len(new), -1.0)}.items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        return new[(pair[1] > 0) & (pair[1] < pair[0])]

    def merge_equal_leaves(self) -> np.ndarray:
        """Turns nodes whose two leaves give one verdict into leaves, from the lowest level up; returns which nodes remain."""
        verdict, inner = 2 * self.frauds > self.total, self.gain > 0
        for low, high in reversed(list(zip(self.levels, [*self.levels[1:], len(self.tree)]))):
            at = low + np.flatnonzero(inner[low:high])
            left = self.left[at]
            inner[at[~inner[left] & ~inner[left + 1] & (verdict[left] == verdict[left + 1])]] = False
        kept = np.zeros(len(self.tree), bool)
        kept[:self.levels[1] if len(self.levels) > 1 else None] = True
        for low, high in zip(self.levels, [*self.levels[1:], len(self.tree)]):
            at = low + np.flatnonzero(inner[low:high] & kept[low:high])
            kept[self.left[at]] = kept[self.left[at] + 1] = True
        self.gain[~inner] = -1.0
        return kept


def _count_rows(batches: Iterator[pa.RecordBatch], grown, open_nodes: dict[int, tuple], level: int, bins: int) -> Iterator[pa.RecordBatch]:
    """Counts the rows in each open node by bin, for the features that the node may cut."""
    feature, cut, left, trees = grown
    tables = {tree: np.zeros((2, choices.size * bins), np.int64) for tree, (_, _, choices) in open_nodes.items()}
    for cells, *data in (block for batch in batches for block in zip(*(c.to_pylist() for c in batch.columns))):
        placed, fraud = np.frombuffer(data[0], np.int16), np.frombuffer(data[1], bool)
        draws = np.frombuffer(data[2], f"u{len(data[2]) // cells // trees}").reshape(trees, cells)
        width = len(placed) // cells
        for tree, (first, slots, choices) in open_nodes.items():
            cell = np.flatnonzero(draws[tree] > 0)
            start, node = cell * width, np.full(len(cell), tree)
            for step in range(level):
                node = left.take(node) + (placed.take(start + feature.take(node)) > cut.take(node))
                if step % 3 == 2 or step == level - 1:  # cells in finished nodes go no further
                    going = np.flatnonzero(left.take(node) != node if step < level - 1 else node >= first)
                    start, node = start.take(going), node.take(going)
            slot = slots.take(node - first)
            going = np.flatnonzero(slot >= 0)
            start, slot = start.take(going), slot.take(going)
            cell = start // width
            times, bad = draws[tree].take(cell).astype(np.int64), np.flatnonzero(fraud.take(cell))
            total, frauds = tables[tree]
            table = slot * (choices.shape[1] * bins)
            for k, choice in enumerate(choices.T):
                at = placed.take(start + choice.take(slot)) + table
                at += k * bins
                np.add.at(total, at, times)
                np.add.at(frauds, at.take(bad), times.take(bad))
    for tree, (total, frauds) in tables.items():
        size = NODES_TOGETHER * open_nodes[tree][2].shape[1] * bins
        for part in range(-(-len(total) // size)):
            piece = slice(part * size, (part + 1) * size)
            cell = np.flatnonzero(total[piece])
            if len(cell):
                arrays = (cell.astype(np.int32), total[piece][cell], frauds[piece][cell])
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([part], pa.int32()),
                                                  *[pa.array([a.tobytes()], pa.binary()) for a in arrays]], ["tree", "part", "cell", "total", "frauds"])


def _mixture(total: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2 * frauds * (total - frauds) / np.maximum(total, 1)


def best_cuts(total: np.ndarray, frauds: np.ndarray) -> dict[str, np.ndarray]:
    """The cut with the largest gain for each node; both arrays count rows by node, feature and bin."""
    n, bad = total[:, 0].sum(axis=1), frauds[:, 0].sum(axis=1)
    below, below_bad = total.cumsum(axis=2)[:, :, :-1], frauds.cumsum(axis=2)[:, :, :-1]
    above, above_bad = n[:, None, None] - below, bad[:, None, None] - below_bad
    gain = (_mixture(n, bad)[:, None, None] - _mixture(below, below_bad) - _mixture(above, above_bad)) / np.maximum(n, 1)[:, None, None]
    gain = np.where((below > 0) & (above > 0), gain, -1.0).reshape(len(n), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(n))
    return {"total": n, "frauds": bad, "gain": gain[nodes, best], "choice": best // below.shape[2], "bin": best % below.shape[2],
            "left_total": below.reshape(len(n), -1)[nodes, best], "left_frauds": below_bad.reshape(len(n), -1)[nodes, best]}


def _level_cuts(cells: DataFrame, trees: _Trees, nodes: np.ndarray, choices: np.ndarray, level: int, bins: int) -> pd.DataFrame:
    """The best cut of each of ``nodes``; they are on one level and sorted by tree."""
    first, owner = trees.levels[-1], trees.tree[nodes]
    slots = np.full(len(trees.tree) - first, -1)
    opened = {}
    for tree in np.unique(owner):
        own = np.flatnonzero(owner == tree)
        slots[nodes[own] - first] = np.arange(len(own))
        opened[int(tree)] = own
    shared = cells.sparkSession.sparkContext.broadcast(
        ((trees.feature, trees.bin, trees.left, trees.levels[1] if level else len(trees.tree)), {tree: (first, slots, choices[own]) for tree, own in opened.items()}))

    def count(batches):
        return _count_rows(batches, *shared.value, level, bins)

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree, part = int(parts["tree"].iloc[0]), int(parts["part"].iloc[0])
        allowed = choices[opened[tree][part * NODES_TOGETHER:(part + 1) * NODES_TOGETHER]]
        sums = np.zeros((2, allowed.size * bins), np.int64)
        for cell, *counts in parts[["cell", "total", "frauds"]].itertuples(index=False):
            sums[:, np.frombuffer(cell, np.int32)] += [np.frombuffer(c, np.int64) for c in counts]
        found = best_cuts(*sums.reshape(2, *allowed.shape, bins))
        found["feature"] = allowed[np.arange(len(allowed)), found.pop("choice")]
        own = nodes[opened[tree][part * NODES_TOGETHER:(part + 1) * NODES_TOGETHER]]
        return pd.DataFrame({"node": own, **found})[[c.split()[0] for c in CUTS.split(", ")]]

    found = cells.mapInArrow(count, COUNTS).groupBy("tree", "part").applyInPandas(choose, CUTS).toArrow().to_pandas()
    shared.destroy()
    return found


def _model_nodes(trees: _Trees, cuts: list[np.ndarray]) -> pa.Table:
    """The forest as MLlib stores it: nodes numbered within their tree, parents before children."""
    kept = np.flatnonzero(trees.merge_equal_leaves())
    kept = kept[np.argsort(trees.tree[kept], kind="stable")]
    tree, inner = trees.tree[kept], trees.gain[kept] > 0
    number = np.zeros(len(trees.tree), int)
    number[kept] = np.arange(len(kept)) - np.searchsorted(tree, tree)
    total, frauds, feature = trees.total[kept], trees.frauds[kept], trees.feature[kept]
    left = trees.left[kept]
    right = np.where(inner, left + 1, left)
    limits = np.array([cuts[f][b] for f, b in zip(feature[inner], trees.bin[kept][inner])], float)

    def ints(values):
        return pa.array(np.where(inner, values, -1).astype(np.int32))

    split = pa.StructArray.from_arrays([ints(feature), pa.ListArray.from_arrays(np.append(0, np.cumsum(inner)).astype(np.int32), limits),
                                        ints(-1)], ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    stats = pa.ListArray.from_arrays(np.arange(0, 2 * len(kept) + 1, 2, np.int32), np.stack([total - frauds, frauds], axis=1).ravel().astype(float))
    data = {"id": pa.array(number[kept].astype(np.int32)), "prediction": (2 * frauds > total).astype(float),
            "impurity": _mixture(total, frauds) / np.maximum(total, 1), "impurityStats": stats, "rawCount": total, "gain": trees.gain[kept],
            "leftChild": ints(number[left]), "rightChild": ints(number[right]), "split": split}
    return pa.table({"treeID": tree.astype(np.int32), "nodeData": pa.StructArray.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v
                                                                                            for v in data.values()], list(data))})


def fit_random_forest(rows: DataFrame, features: list[str], estimator: RandomForestClassifier, key: str = "seq") -> RandomForestClassificationModel:
    """A random forest with the trees, depth, bins and seed of ``estimator``; each cut chooses among the square root of the features.

    ``rows`` has the numeric ``features`` without gaps, the estimator's label column (1 for fraud, else 0) and ``key``,
    which only picks the sample of rows that places the cuts between bins.
    """
    spark, bins, seed = rows.sparkSession, estimator.getMaxBins(), estimator.getSeed()
    sample = sample_rows(rows.select(key, *features), max(bins * bins, 10_000), key, seed).toArrow()
    if not sample.num_rows:
        raise ValueError("a forest needs at least one row to learn from")
    cuts = [cut_values(sample[f].to_numpy(), bins) for f in features]
    cells = written(_cells(rows, features, estimator.getLabelCol(), cuts, estimator.getNumTrees(), seed), "drawn_cells")
    random, trees = np.random.default_rng(seed), _Trees(estimator.getNumTrees())
    nodes = trees.tree
    for level in range(estimator.getMaxDepth()):
        choices = random.random((len(nodes), len(features))).argsort(axis=1)[:, :int(np.ceil(np.sqrt(len(features))))]
        # Whole trees share a pass over the rows for as long as their open nodes fit.
        passes = np.cumsum(np.bincount(trees.tree[nodes]))[trees.tree[nodes]] // NODES_AT_ONCE
        found = [_level_cuts(cells, trees, nodes[passes == p], choices[passes == p], level, bins) for p in np.unique(passes)]
        nodes = trees.split(pd.concat(found).sort_values("node"))
        if not len(nodes):
            break
    path = os.path.join(run_dir(spark, "steps"), "random_forest")
    # MLlib describes the model itself: a forest of the same parameters on two rows is saved, then given the grown trees.
    two = spark.createDataFrame([(float(i), Vectors.dense([float(i)] * len(features))) for i in (0, 1)],
                                [estimator.getLabelCol(), estimator.getFeaturesCol()])
    estimator.fit(two).write().save(path)
    spark.createDataFrame(_model_nodes(trees, cuts)).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "data"))
    return RandomForestClassificationModel.load(path)
