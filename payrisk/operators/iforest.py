"""Isolation Forest on Spark (Liu, Ting and Zhou, ICDM 2008).

Fitting
    Each tree draws ``psi`` training rows without replacement. Every row draws
    the trees it joins from (seed, key), a little more than ``psi`` candidates
    per tree, so the rows shuffled are about trees x psi whatever the table
    size. Each tree is grown in its own group
    (``groupBy("tree").applyInPandas``) one level at a time with NumPy, and
    becomes rows of a node table. Every random draw comes from (seed, tree), so
    the forest does not depend on partitioning, and a forest of k trees is the
    first k trees of a larger forest with the same seed.

Scoring
    The node table has at most trees x (2 psi - 1) rows whatever the data size;
    it is collected once, broadcast as flat arrays, and walked for many rows at
    once. Rows that lie close together are put into boxes, and a whole box walks
    each tree as far as all of it goes the same way; smaller boxes go on from
    there. The path length of a row in a tree is its leaf depth plus c(leaf
    size); the raw score is -2^(-mean length / c(psi)) and the anomaly score is
    raw minus the offset, the ``contamination`` quantile of the training rows'
    raw scores. Lower is stranger; a row is predicted anomalous (1) when its
    anomaly score is below 0.

Strange rows only
    The offset and the predictions depend on the few rows with short paths.
    The shortest path below the point where a box was parted bounds the paths of
    its rows from below. Only boxes whose bound does not exceed the limit go on,
    so every path up to the limit is exact, and no row is left out of the
    offset's ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.quantiles import quantiles

EULER_GAMMA = 0.5772156649015329

# Rows that are walked together; the more there are, the closer they lie in their boxes.
ROWS_TOGETHER = 200_000
# Rows of a box, from the first walk to the last.
BOX_ROWS = (2048, 256, 32, 4, 1)
# Places (trees x boxes) that are walked at once: few enough for the processor's cache.
PLACES_A_WALK = 1 << 18
# Training rows that the limit for short paths is estimated from.
LIMIT_ROWS = 40_000

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("cut", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def average_path_length(m):
    """c(m): the mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


@dataclass
class ForestParams:
    n_estimators: int = 100
    max_samples: str = "auto"
    max_features: float = 1.0
    contamination: float = 0.001
    seed: int = 42

    def psi(self, n: int) -> int:
        if self.max_samples == "auto":
            return int(min(256, n))
        return int(min(int(self.max_samples), n))


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int, features: np.ndarray) -> dict:
    """Grows one isolation tree on the rows of X, one level at a time.

    ``features`` are the column indices this tree may split on. A node becomes
    a leaf at ``max_depth``, with one row, or when its rows are identical in
    those features. Otherwise it splits on a random feature that varies in it,
    at a cut drawn uniformly in [min, max); rows with ``x <= cut`` go left.
    Children are numbered consecutively (right = left + 1). Rows stay grouped
    by node in one array; each level partitions every group stably into its
    left and right rows with running counts, without sorting.
    Returns node arrays in breadth-first order: feature (-1 for a leaf), cut,
    left, right, size, depth and value (the leaf's path length).
    """
    n = X.shape[0]
    cap = max(1, 2 * n - 1)
    feature = np.full(cap, -1, dtype=np.int32)
    cut = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int32)
    size = np.zeros(cap, dtype=np.int64)
    depth_of = np.zeros(cap, dtype=np.int32)
    size[0] = n
    Xf = np.ascontiguousarray(X[:, features])
    flat_x = Xf.ravel()
    rows = np.arange(n)
    active = np.array([0]) if (n > 1 and max_depth > 0) else np.array([], dtype=np.int64)
    seg_size = np.array([n]) if active.size else np.array([], dtype=np.int64)
    next_id = 1
    depth = 0
    k_feats = len(features)
    while active.size:
        starts = np.r_[0, np.cumsum(seg_size)[:-1]]
        seg = np.repeat(np.arange(active.size), seg_size)
        r_first = rng.random(active.size)
        r_again = rng.random(active.size)
        r_cut = rng.random(active.size)
        # A first feature per node, uniform over the tree's features; its range decides most nodes.
        chosen = np.minimum((r_first * k_feats).astype(np.int64), k_feats - 1)
        col = flat_x[rows * len(features) + chosen[seg]]
        lo = np.minimum.reduceat(col, starts)
        hi = np.maximum.reduceat(col, starts)
        flat = hi <= lo
        if flat.any():
            # Where the first feature is constant, choose uniformly among the features that vary there
            # (none: the rows are identical and the node stays a leaf). Overall each varying feature is
            # equally likely, as when features are drawn until one varies.
            redo = np.flatnonzero(flat)
            sub_rows = rows[flat[seg]]
            sub_starts = np.r_[0, np.cumsum(seg_size[redo])[:-1]]
            block = Xf[sub_rows]
            mins = np.minimum.reduceat(block, sub_starts, axis=0)
            maxs = np.maximum.reduceat(block, sub_starts, axis=0)
            varying = maxs > mins
            counts = varying.sum(axis=1)
            pick = np.minimum((r_again[redo] * counts).astype(np.int64), np.maximum(counts - 1, 0)) + 1
            second = np.argmax(np.cumsum(varying, axis=1) >= pick[:, None], axis=1)
            ok = counts > 0
            chosen[redo] = np.where(ok, second, chosen[redo])
            lo[redo] = np.where(ok, mins[np.arange(redo.size), second], lo[redo])
            hi[redo] = np.where(ok, maxs[np.arange(redo.size), second], hi[redo])
        split = hi > lo
        n_split = int(split.sum())
        if n_split == 0:
            break
        cuts = lo + r_cut * (hi - lo)
        cuts = np.where(cuts >= hi, lo, cuts)
        rank = np.cumsum(split) - 1
        nodes = active[split]
        feature[nodes] = features[chosen[split]]
        cut[nodes] = cuts[split]
        left[nodes] = next_id + 2 * rank[split]
        # Stable partition of each splitting group: left rows first, then right rows.
        keep = split[seg]
        rows, seg = rows[keep], seg[keep]
        goes_left = flat_x[rows * len(features) + chosen[seg]] <= cuts[seg]
        sizes = seg_size[split]
        n_left = np.bincount(rank[seg], weights=goes_left, minlength=n_split).astype(np.int64)
        new_start = np.r_[0, np.cumsum(sizes)[:-1]]
        excl = np.cumsum(goes_left) - goes_left
        seg_first = np.r_[0, np.cumsum(sizes)[:-1]]
        left_rank = excl - excl[seg_first][rank[seg]]
        in_seg = np.arange(rows.size) - seg_first[rank[seg]]
        pos = new_start[rank[seg]] + np.where(goes_left, left_rank, n_left[rank[seg]] + in_seg - left_rank)
        ordered = np.empty_like(rows)
        ordered[pos] = rows
        child_sizes = np.empty(2 * n_split, dtype=np.int64)
        child_sizes[0::2] = n_left
        child_sizes[1::2] = sizes - n_left
        children = np.arange(next_id, next_id + 2 * n_split)
        size[children] = child_sizes
        depth_of[children] = depth + 1
        next_id += 2 * n_split
        depth += 1
        grow_on = (child_sizes > 1) if depth < max_depth else np.zeros(2 * n_split, dtype=bool)
        rows = ordered[np.repeat(grow_on, child_sizes)]
        active = children[grow_on]
        seg_size = child_sizes[grow_on]
    right = np.where(left[:next_id] >= 0, left[:next_id] + 1, -1).astype(np.int32)
    out = {"feature": feature[:next_id], "cut": cut[:next_id], "left": left[:next_id], "right": right,
           "size": size[:next_id], "depth": depth_of[:next_id]}
    leaf = out["feature"] < 0
    out["value"] = np.where(leaf, out["depth"] + average_path_length(out["size"]), 0.0)
    return out


def tree_features(rng: np.random.Generator, d: int, max_features: float) -> np.ndarray:
    """The features a tree may use: max(1, floor(max_features x d)) of d, drawn once per tree."""
    k = max(1, int(math.floor(max_features * d)))
    if k >= d:
        return np.arange(d)
    return np.sort(rng.choice(d, size=k, replace=False))


def tree_rng(seed: int, tree: int) -> np.random.Generator:
    return np.random.default_rng([int(seed), int(tree)])


_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tree_hash(seed: int, tree: int, keys: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) fixed by (seed, tree, key hash)."""
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed & 0xFFFFFFFF) * np.uint64(0x9E3779B97F4A7C15)
                      ^ np.uint64(tree & 0xFFFFFFFF) * np.uint64(0xC2B2AE3D27D4EB4F) ^ np.uint64(0x5851F42D4C957F2D))
        h = _mix64(keys.astype(np.int64).view(np.uint64) ^ base)
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _node_frame(tree: int, t: dict) -> pd.DataFrame:
    m = len(t["feature"])
    return pd.DataFrame({
        "tree": np.full(m, tree, dtype=np.int32), "node": np.arange(m, dtype=np.int32),
        "feature": t["feature"].astype(np.int32), "cut": t["cut"].astype(np.float64),
        "left": t["left"].astype(np.int32), "right": t["right"].astype(np.int32),
        "size": t["size"].astype(np.int32), "depth": t["depth"].astype(np.int32),
        "value": t["value"].astype(np.float64)})


def _grow_one(X: np.ndarray, tree: int, seed: int, max_depth: int, max_features: float) -> pd.DataFrame:
    rng = tree_rng(seed, tree)
    feats = tree_features(rng, X.shape[1], max_features)
    return _node_frame(tree, grow_tree(X, rng, max_depth, feats))


def draw_trees(keys: np.ndarray, seed: int, trees: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, tree) pairs in which each row joins each tree with chance ``share``, fixed by (seed, key).

    Every row jumps from one tree it joins to the next by geometric gaps, so the cost is that of the pairs drawn,
    not of rows x trees, and the first trees' draws do not depend on how many trees follow.
    """
    rows, places, draw = np.arange(len(keys)), np.full(len(keys), -1, dtype=np.int64), 0
    while len(rows):
        if share < 1.0:
            gaps = np.log1p(-tree_hash(seed, draw, keys[rows])) / math.log1p(-share)
            places = places + 1 + np.minimum(gaps, trees).astype(np.int64)
        else:
            places = places + 1
        inside = places < trees
        rows, places, draw = rows[inside], places[inside], draw + 1
        yield rows, places


def candidate_rows(keyed: DataFrame, features: list[str], draws: list[tuple[str, int, int, float]]) -> DataFrame:
    """The rows of ``keyed`` once for each tree that they join, with the columns ``_k``, ``forest`` and ``tree``.

    Each forest has a draw of its own: the column of its key hashes, its seed, its trees and the share of rows for a tree.
    """
    fields = [*[keyed.schema[f] for f in features], T.StructField("_k", T.LongType()), T.StructField("forest", T.IntegerType()),
              T.StructField("tree", T.IntegerType())]
    names = [field.name for field in fields]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.select(features)
            for forest, (column, seed, trees, share) in enumerate(draws):
                keys, per_slice = batch.column(column).to_numpy(), max(1, int(200_000 / (trees * share + 1)))
                for start in range(0, len(keys), per_slice):
                    drawn = list(draw_trees(keys[start:start + per_slice], seed, trees, share))
                    rows, places = (np.concatenate(found) for found in zip(*drawn))
                    if len(rows):
                        taken = values.take(pa.array(rows + start))
                        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(keys[rows + start]), pa.array(np.full(len(rows), forest), pa.int32()),
                                                          pa.array(places, pa.int32())], names=names)

    return keyed.mapInArrow(draw, T.StructType(fields))


def grow_sample(features: list[str], psi: list[int], max_depth: list[int], params: list[ForestParams]):
    """Per forest and tree: its candidate rows in, node rows out. The psi smallest hashes form the sample."""

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        forest, tree = int(pdf["forest"].iloc[0]), int(pdf["tree"].iloc[0])
        p, keys = params[forest], pdf["_k"].to_numpy(dtype=np.int64)
        take = np.lexsort((keys, tree_hash(p.seed, -1 - tree, keys)))[:psi[forest]]
        X = pdf[features].to_numpy(dtype=np.float64)[take]
        return _grow_one(X, tree, p.seed, max_depth[forest], p.max_features).assign(forest=np.int32(forest))

    return grow


def fit_nodes_of_all(train: DataFrame, features: list[str], params: list[ForestParams], key: str = "seq",
                     n: int | None = None, path: str | None = None) -> Iterator[tuple[pd.DataFrame, int, int]]:
    """Grows several forests in one pass over the rows; returns (node table on the driver, psi, max depth) of each, one at a time.

    Every row draws the trees it joins, with a chance that gives each tree
    several standard deviations more than psi candidates; the psi with the
    smallest hashes are its sample. Any row can be drawn, each tree is a group
    of its own at every table size, and the rows shuffled are about
    trees x psi. Should a tree fall short, the forests are redrawn with a larger
    chance. A node table has at most trees x (2 psi - 1) rows. With ``path``
    the executors write them there as Parquet, parted by ``forest``, before they are read back.
    """
    n = n if n is not None else train.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = [p.psi(n) for p in params]
    max_depth = [int(math.ceil(math.log2(max(size, 2)))) for size in psi]
    hashes = {seed: f"_k{i}" for i, seed in enumerate(dict.fromkeys(p.seed for p in params))}
    keyed = train.select(*[F.xxhash64(F.lit(str(seed)), F.col(key)).alias(name) for seed, name in hashes.items()], *features)
    schema = T.StructType([*NODE_SCHEMA.fields, T.StructField("forest", T.IntegerType())])
    slack = 8.0
    while True:
        shares = [min(1.0, (size + slack * math.sqrt(size) + 16) / n) for size in psi]
        draws = [(hashes[p.seed], p.seed, p.n_estimators, share) for p, share in zip(params, shares)]
        grown = candidate_rows(keyed, features, draws).groupBy("forest", "tree").applyInPandas(
            grow_sample(features, psi, max_depth, params), schema)
        if path:
            grown.write.mode("overwrite").partitionBy("forest").parquet(path)
            grown = train.sparkSession.read.schema(schema).parquet(path)
        else:
            grown = train.sparkSession.createDataFrame(grown.toArrow(), schema)
        sizes = grown.filter("node = 0").select("forest", "size").toPandas().groupby("forest")["size"].agg(list)
        if all(share >= 1.0 or sizes.get(i) == [psi[i]] * params[i].n_estimators for i, share in enumerate(shares)):
            return ((one_forest(grown, i).toArrow().to_pandas(), psi[i], max_depth[i]) for i in range(len(params)))
        slack *= 8


def one_forest(nodes: DataFrame, forest: int = 0) -> DataFrame:
    """The node table of one of the forests of :func:`fit_nodes_of_all`."""
    return nodes.filter(F.col("forest") == forest).select(*NODE_SCHEMA.names)


def fit_nodes(train: DataFrame, features: list[str], params: ForestParams, key: str = "seq",
              n: int | None = None, path: str | None = None) -> tuple[pd.DataFrame, int, int]:
    """Grows one forest; returns (node table on the driver, psi, max depth)."""
    return next(fit_nodes_of_all(train, features, [params], key, n, path))


def bits_a_feature(features: int) -> int:
    """How many bits of a 63-bit key each feature gets."""
    return max(1, min(6, 63 // features))


def position_keys(X: np.ndarray, marks: list[np.ndarray]) -> np.ndarray:
    """Numbers that are close for rows which few of the features' ``marks`` part (their bits take turns)."""
    places = [np.searchsorted(m, X[:, j]).astype(np.uint64) for j, m in enumerate(marks)]
    key = np.zeros(len(X), dtype=np.uint64)
    for bit in reversed(range(max(len(m) for m in marks).bit_length())):
        for place in places:
            key = (key << np.uint64(1)) | ((place >> np.uint64(bit)) & np.uint64(1))
    return key


def dealt_by_position(df: DataFrame, source: DataFrame, features: list[str], key: str = "seq", seed: int = 42) -> DataFrame:
    """``df`` in parts of about ``ROWS_TOGETHER`` rows that lie close together, so that their boxes are small.

    The parts' borders come from a sample of ``source``, the same rows before costlier steps; every row is dealt.
    Rows at the same place fill all the parts that it spans.
    """
    n = source.count()
    parts = -(-n // ROWS_TOGETHER)
    if parts < 2:
        return df
    some = source.select(*features).sample(min(1.0, LIMIT_ROWS / n), seed=seed).toArrow()
    some = np.column_stack([some[f].to_numpy().astype(np.float64) for f in features])
    marks = list(np.quantile(some, np.linspace(0, 1, 2 ** bits_a_feature(len(features)) + 1)[1:-1], axis=0, method="lower").T)
    keys = np.sort(position_keys(some, marks))
    borders = keys[np.arange(1, parts) * len(keys) // parts]

    @F.pandas_udf(T.IntegerType())
    def part(values: pd.DataFrame, spread: pd.Series) -> pd.Series:
        at = position_keys(values.to_numpy(dtype=np.float64), marks)
        first, last = np.searchsorted(borders, at, "left"), np.searchsorted(borders, at, "right")
        return pd.Series(first + spread.to_numpy() % (last - first + 1))

    return df.withColumn("_part", part(F.struct(*features), F.hash(key))).repartitionById(parts, "_part").drop("_part")


@dataclass
class Forest:
    """A fitted forest: parameters, feature order, sample size, node arrays and the offset."""

    params: ForestParams
    features: list[str]
    psi: int
    max_depth: int
    arrays: dict = field(repr=False)
    offset: float | None = None

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, params: ForestParams, features: list[str], psi: int,
                   max_depth: int, offset: float | None = None) -> "Forest":
        """Flattens a node table (tree, node, ...) into global arrays, trees in order.

        A leaf's cut is not a number, so a walk needs no other test for leaves:
        no row lies on either side of it.
        """
        nodes = nodes.sort_values(["tree", "node"], kind="mergesort")
        trees = nodes["tree"].to_numpy()
        local = nodes["node"].to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.r_[True, trees[1:] != trees[:-1]])
        base = np.repeat(starts, np.diff(np.r_[starts, len(trees)]))
        feat = nodes["feature"].to_numpy().astype(np.int64)
        leaf = feat < 0
        left = nodes["left"].to_numpy().astype(np.int64)
        arrays = {
            "roots": starts.astype(np.int64),
            "feature": np.where(leaf, 0, feat),
            "cut": np.where(leaf, np.nan, nodes["cut"].to_numpy().astype(np.float64)),
            "left": np.where(leaf, local, left) + base,
            "value": nodes["value"].to_numpy().astype(np.float64),
        }
        arrays["left"] = arrays["left"].astype(np.int64)
        # The shortest path that ends below each node.
        least, children = arrays["value"].copy(), arrays["left"][~leaf]
        for _ in range(max_depth):
            least[~leaf] = np.minimum(least[children], least[children + 1])
        arrays["least"] = least
        # Some of each feature's cuts, evenly spaced: between two of them lie equally many cuts of the forest.
        bits = bits_a_feature(len(features))
        cuts = [np.sort(arrays["cut"][~leaf & (feat == j)]) for j in range(len(features))]
        arrays["marks"] = [c[np.linspace(0, len(c) - 1, 2 ** bits - 1).astype(int)] if len(c) else c for c in cuts]
        return cls(params, list(features), psi, max_depth, arrays, offset)

    def same_trees(self, other: "Forest") -> bool:
        """Whether both forests score every row alike, apart from their offsets."""
        return self.features == other.features and self.psi == other.psi and all(
            np.array_equal(self.arrays[name], other.arrays[name], equal_nan=True) for name in ("roots", "feature", "cut", "left", "value"))

    def path_lengths(self, X: np.ndarray, checkpoints: list[int]) -> np.ndarray:
        """Sum of path lengths over the first k trees for each k in ``checkpoints`` (rows x checkpoints)."""
        return self.short_path_lengths(X, checkpoints, np.full(len(checkpoints), np.inf))

    def neighbours(self, X: np.ndarray) -> np.ndarray:
        """The rows of X in an order that keeps rows together which few cuts of the forest part."""
        return np.argsort(position_keys(X, self.arrays["marks"]), kind="stable")

    def short_path_lengths(self, X: np.ndarray, checkpoints: list[int], limits: np.ndarray) -> np.ndarray:
        """``path_lengths`` up to the limit of each checkpoint, and infinity above it.

        Boxes of close rows walk first; smaller boxes, and at last single rows, go on where a larger one was parted.
        """
        X = np.where(np.isnan(X), -np.inf, X)  # both go left at every cut
        order = self.neighbours(X)
        near = X[np.r_[order, np.full(-len(X) % BOX_ROWS[0], order[-1])]] if len(X) else X
        bounds = [(near.ravel(), near.ravel()) if size == 1 else
                  tuple(f.reduceat(near, np.arange(0, len(near), size)).ravel() for f in (np.minimum, np.maximum))
                  for size in BOX_ROWS] if len(X) else []
        roots, bounded = self.arrays["roots"][:max(checkpoints), None], np.isfinite(limits).any()
        group = max(1, PLACES_A_WALK // len(roots))
        found = np.full((len(near), len(checkpoints)), np.inf)
        boxes = np.arange(len(near) // BOX_ROWS[0])
        waiting = [(0, boxes[i:i + group], roots) for i in range(0, len(boxes), group)]
        while waiting:
            level, boxes, nodes = waiting.pop()
            nodes = np.repeat(nodes, len(boxes) // nodes.shape[1], axis=1)
            third = -(-len(nodes) // 3) if bounded else len(nodes)
            for tree in range(0, len(nodes), third):
                nodes[tree:tree + third] = self._walk_together(*bounds[level], boxes * X.shape[1], nodes[tree:tree + third])
                if bounded:  # what the other trees add at least is known from the larger box
                    short = (self._summed("least", nodes, checkpoints) <= limits).any(axis=1)
                    boxes, nodes = boxes[short], nodes[:, short]
            if BOX_ROWS[level] == 1:
                found[boxes] = self._summed("value", nodes, checkpoints)
                continue
            parts = BOX_ROWS[level] // BOX_ROWS[level + 1]
            smaller, step = boxes[:, None] * parts + np.arange(parts), max(1, group // parts)
            waiting += [(level + 1, smaller[i:i + step].ravel(), nodes[:, i:i + step]) for i in range(0, len(boxes), step)]
        out = np.empty((len(X), len(checkpoints)))
        out[order] = found[:len(X)]
        return np.where(out <= limits, out, np.inf)

    def _walk_together(self, low: np.ndarray, high: np.ndarray, first: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The node (trees x boxes) where each box ends: a leaf, or the first cut that parts it.

        ``first`` is where a box's values start in ``low`` and ``high``.
        """
        feature, cut, left = (self.arrays[name] for name in ("feature", "cut", "left"))
        ends = nodes.ravel().copy()
        going = np.flatnonzero(~np.isnan(cut.take(ends)))
        node, first = ends.take(going), first.take(going % nodes.shape[1])
        while len(going):
            place, at = feature.take(node) + first, cut.take(node)
            right = low.take(place) > at
            on = np.flatnonzero(right | (high.take(place) <= at))  # neither holds at a leaf
            going, first, node = going.take(on), first.take(on), left.take(node.take(on)) + right.take(on)
            ends[going] = node
        return ends.reshape(nodes.shape)

    def _summed(self, name: str, nodes: np.ndarray, checkpoints: list[int]) -> np.ndarray:
        """The nodes' ``value`` or ``least``, added up over the first k trees, tree by tree (boxes x checkpoints)."""
        total, out = np.zeros(nodes.shape[1]), np.empty((nodes.shape[1], len(checkpoints)))
        for done, lengths in enumerate(self.arrays[name].take(nodes), 1):
            total += lengths
            for column, k in enumerate(checkpoints):
                if k == done:
                    out[:, column] = total
        return out


def path_length_columns(spark: SparkSession, forest: Forest, cols: list[Column | str],
                        checkpoints: list[int], limits: list[float] | None = None) -> Column:
    """A struct column ``h<k>`` = mean path length over the first k trees, for each k.

    The forest's arrays travel once per executor as a broadcast variable. With
    ``limits``, one for each k, longer means are given as infinity, which
    spares most rows the walk.
    """
    bc = spark.sparkContext.broadcast((forest.arrays, forest.max_depth))
    names = [f"h{k}" for k in checkpoints]
    schema = T.StructType([T.StructField(nm, T.DoubleType()) for nm in names])
    ks = list(checkpoints)

    @F.pandas_udf(schema)
    def walk(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays, depth = bc.value
        f = Forest(ForestParams(), [], 0, depth, arrays)
        trees = np.asarray(ks, dtype=np.float64)
        for X in _gathered(it, ROWS_TOGETHER):
            sums = f.short_path_lengths(X, ks, np.asarray(limits) * trees) if limits else f.path_lengths(X, ks)
            yield pd.DataFrame(sums / trees, columns=names)

    return walk(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[np.ndarray]:
    """The batches' values, joined until they hold at least ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.to_numpy(dtype=np.float64))
        size += len(batch)
        if size >= rows:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def raw_score(mean_path: Column, psi: int) -> Column:
    """-2^(-mean path / c(psi)): in (-1, 0), lower is stranger."""
    c = float(average_path_length(np.array([psi]))[0]) or 1.0
    return -F.pow(F.lit(2.0), -mean_path / F.lit(c))


def raw_scores(df: DataFrame, forest: Forest, checkpoints: list[int], limits: list[float] | None = None,
               keep: list[str] | None = None, short_only: bool = False) -> DataFrame:
    """The columns ``keep`` and ``raw<k>``, the raw score of the first k trees for each k; paths above their limit score 0.

    With ``short_only``, rows whose paths are all above their limits are left out.
    """
    bc = df.sparkSession.sparkContext.broadcast((forest.arrays, forest.max_depth))
    keep, ks, width = keep or [], list(checkpoints), len(forest.features)
    rows = df.select(*keep, *[F.col(f).cast("double") for f in forest.features])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, depth = bc.value
        f = Forest(ForestParams(), [], 0, depth, arrays)
        trees = np.asarray(ks, dtype=np.float64)
        for held in _joined(batches, ROWS_TOGETHER):
            X = np.column_stack([c.to_numpy() for c in held.columns[-width:]])
            sums = f.short_path_lengths(X, ks, np.asarray(limits) * trees) if limits else f.path_lengths(X, ks)
            out = pa.Table.from_arrays([*held.columns[:-width], *[pa.array(h) for h in (sums / trees).T]], names)
            yield from (out.filter(pa.array(np.isfinite(sums).any(axis=1))) if short_only else out).to_batches()

    names = [*keep, *[f"h{k}" for k in ks]]
    schema = T.StructType([*rows.schema.fields[:len(keep)], *[T.StructField(f"h{k}", T.DoubleType()) for k in ks]])
    return rows.mapInArrow(walk, schema).select(*keep, *[raw_score(F.col(f"h{k}"), forest.psi).alias(f"raw{k}") for k in ks])


def _joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches, joined until they hold at least ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def path_limit(raw: float, psi: int) -> float:
    """The mean path length of a raw score, a trifle longer so that rounding loses no row."""
    c = float(average_path_length(np.array([psi]))[0]) or 1.0
    return -c * math.log2(-raw) * (1 + 1e-9) if raw < 0 else math.inf


def short_path_limits(train: DataFrame, forest: "Forest", checkpoints: list[int], share: float) -> list[float] | None:
    """For each k, a mean path length that a little more than ``share`` of the training rows do not exceed.

    It is an estimate from some rows, so :func:`score_offsets` checks that it was long enough. None for small tables.
    """
    n = train.count()
    if n <= 2 * LIMIT_ROWS:
        return None
    h = path_length_columns(train.sparkSession, forest, forest.features, checkpoints)
    wide = min(1.0, share + 5 * math.sqrt(share / LIMIT_ROWS) + 5 / LIMIT_ROWS)
    some = train.sample(LIMIT_ROWS / n, seed=forest.params.seed).select(h.alias("h"))
    found = some.agg(*[F.percentile(f"h.h{k}", F.lit(wide)) for k in checkpoints]).first()
    return None if None in found else list(found)


def score_offsets(short: DataFrame, columns: list[str], shares: list[float], n: int) -> dict[tuple[str, float], float] | None:
    """The quantiles of n rows' raw scores by (column, share), from the rows with a path up to its limit.

    Longer paths score 0. None if a rank is wanted among them.
    """
    found = quantiles(short, columns, shares, extra={"known": lambda v: F.count_if(v < 0)}, total=n).collect()
    if not found or any(r["known"] < min(n, math.ceil(r["q"] * (n - 1)) + 1) for r in found):
        return None
    return {(r["column"], r["q"]): r["value"] for r in found}


def forest_offset(train: DataFrame, forest: "Forest", contamination: float) -> float:
    """The contamination quantile of the training rows' raw scores."""
    k, n = forest.params.n_estimators, train.count()
    for limits in (short_path_limits(train, forest, [k], contamination), None):
        raw = raw_scores(train, forest, [k], limits, short_only=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            offsets = score_offsets(raw, [f"raw{k}"], [contamination], n)
        finally:
            raw.unpersist()
        if offsets:
            break
    return offsets[f"raw{k}", contamination]


def fit_forest(train: DataFrame, features: list[str], params: ForestParams, key: str = "seq") -> "Forest":
    """Fits the forest and its offset (the contamination quantile of training raw scores)."""
    n = train.count()
    nodes, psi, depth = fit_nodes(train, features, params, key, n)
    forest = Forest.from_nodes(nodes, params, features, psi, depth)
    forest.offset = forest_offset(train, forest, params.contamination)
    return forest


def score(df: DataFrame, forest: Forest) -> DataFrame:
    """Adds raw_score, anomaly_score (raw - offset) and prediction (1 when anomaly_score < 0)."""
    k = forest.params.n_estimators
    h = path_length_columns(df.sparkSession, forest, forest.features, [k])[f"h{k}"]
    raw = raw_score(h, forest.psi)
    anomaly = raw - F.lit(forest.offset)
    return df.withColumns({"raw_score": raw}).withColumns({
        "anomaly_score": F.col("raw_score") - F.lit(forest.offset),
        "prediction": F.when(F.col("raw_score") - F.lit(forest.offset) < 0, 1).otherwise(0)})


def score_flagged(df: DataFrame, forest: Forest) -> DataFrame:
    """Adds prediction as :func:`score` does, and anomaly_score where it is 1; rows with long paths are spared the walk."""
    k = forest.params.n_estimators
    h = path_length_columns(df.sparkSession, forest, forest.features, [k], [path_limit(forest.offset, forest.psi)])[f"h{k}"]
    anomaly = F.col("raw_score") - F.lit(forest.offset)
    return df.withColumn("raw_score", raw_score(h, forest.psi)).withColumns({
        "anomaly_score": F.when(anomaly < 0, anomaly), "prediction": F.when(anomaly < 0, 1).otherwise(0)}).drop("raw_score")


def register_sql_function(spark: SparkSession, forest: Forest, name: str = "anomaly_score"):
    """Registers ``name(f1, ..., fd)`` for SQL: the forest's anomaly score (raw score minus offset).

    The arguments are the forest's features in order, already scaled.
    """
    k = forest.params.n_estimators
    c = float(average_path_length(np.array([forest.psi]))[0]) or 1.0
    bc = spark.sparkContext.broadcast((forest.arrays, forest.max_depth))
    offset = float(forest.offset or 0.0)

    @F.pandas_udf(T.DoubleType())
    def anomaly(*cols: pd.Series) -> pd.Series:
        arrays, depth = bc.value
        f = Forest(ForestParams(), [], 0, depth, arrays)
        X = np.column_stack([col.to_numpy(dtype=np.float64) for col in cols])
        mean = f.path_lengths(X, [k])[:, 0] / k
        return pd.Series(-np.power(2.0, -mean / c) - offset)

    return spark.udf.register(name, anomaly)
