"""Hard negatives from shared candidate lists.

Anchors that point in similar directions form a cluster. No anchor of a cluster
can score more with a candidate than the cluster's angular bound allows: the
candidate's length times the cosine of its angle to the cluster's centre, less
the cluster's own widest angle. Each task sorts its candidates once for each
cluster by this bound, and every anchor of the cluster walks that one list until
the bound proves that nothing further down can enter its results.

Anchors are taken in groups of bounded size. Each group is sent to the tasks
that hold the candidates, so candidates are never shuffled or paired up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import slices, written

GROUP_ANCHORS = 32_768
FIT_ANCHORS = 4096  # of each group; the centres are fitted on so many at most, the widest angle covers all
CLUSTER_ANCHORS = 32
MOST_CLUSTERS = 256
SLICE_ROWS = 8192
STRIDE = 512
NONE = -np.iinfo(np.int64).max
FOUND = "anchor_id long, ask int, other_id long, score long"


def whole_vectors(items: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components ``floor(scale * x)``; rows with a missing part are left out."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_ROWS):
            vectors = batch.column(2)
            values = np.asarray(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), np.float64)
            ends = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())
            bad = np.append(0, np.cumsum(~np.isfinite(values)))  # nulls have become NaN
            starts = np.append(0, ends)[:len(ends)]
            whole = np.floor(scale * np.where(np.isfinite(values), values, 0)).astype("<i8")
            packed = [None if bad[end] > bad[start] else whole[start:end].tobytes() for start, end in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])

    return items.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        scaled, "vec_id long, label long, vector binary").where("vector IS NOT NULL")


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(x, "<i8") for x in column.to_pylist()]
    width = max([width, *map(len, rows)])
    if all(len(row) == width for row in rows):
        return np.array(rows, np.int64).reshape(len(rows), width)
    return np.array([np.pad(row, (0, width - len(row))) for row in rows], np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


@dataclass
class Cluster:
    members: np.ndarray
    centre: np.ndarray
    angle: float


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_anchors(vectors: np.ndarray) -> list[Cluster]:
    """Clusters by direction: centres fitted on a bounded, evenly spaced part of the anchors, every anchor placed."""
    units, _ = directions(vectors)
    fitted = units[::-(-len(units) // FIT_ANCHORS)]
    count = max(1, min(MOST_CLUSTERS, len(fitted) // CLUSTER_ANCHORS))
    centres = fitted[np.arange(count) * len(fitted) // count]
    for _ in range(8):
        nearest = (fitted @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, fitted)
        centres = np.where((sums ** 2).sum(axis=1, keepdims=True) > 0, directions(sums)[0], centres)
    cosines = units @ centres.T
    nearest = cosines.argmax(axis=1)
    return [Cluster(rows, centres[k], float(np.arccos(np.clip(cosines[rows, k].min(), -1, 1))))
            for k in range(count) if len(rows := np.flatnonzero(nearest == k))]


@dataclass
class Asks:
    """What a group of anchors looks for: the ``most`` best scores of an anchor from ``low`` to ``high``.

    ``owner`` is the anchor's row; ``same`` asks for its own label (itself left out), else for other labels.
    """

    anchor_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    number: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int


class Results:
    """The best candidates of each ask so far, higher scores first, then smaller ids."""

    def __init__(self, asks: Asks):
        self.asks = asks
        self.scores = np.full((len(asks.owner), asks.most), NONE)
        self.ids = np.zeros((len(asks.owner), asks.most), np.int64)

    def least_wanted(self, rows: np.ndarray) -> np.ndarray:
        """The lowest score that could still change each ask."""
        return np.maximum(self.scores[rows, -1], self.asks.low[rows])

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Offer candidates to the asks ``rows``; ``scores`` has one row for each of them."""
        asks, owner = self.asks, self.asks.owner[rows]
        fits = (labels == asks.labels[owner, None]) == asks.same
        fits &= (scores >= self.least_wanted(rows)[:, None]) & (scores <= asks.high[rows, None])
        if asks.same:
            fits &= ids != asks.anchor_ids[owner, None]
        if scores.shape[1] > asks.most:
            valid = np.where(fits, scores, NONE)
            fits &= scores >= np.partition(valid, -asks.most, axis=1)[:, -asks.most, None]
        at, column = np.nonzero(fits)
        if not len(at):
            return
        touched = np.unique(at)
        old_at = np.repeat(touched, asks.most)
        old_scores, old_ids = self.scores[rows[touched]].ravel(), self.ids[rows[touched]].ravel()
        at, all_scores, all_ids = (np.concatenate(pair) for pair in (
            (old_at, at), (old_scores, scores[at, column]), (old_ids, ids[column])))
        order = np.lexsort((all_ids, -all_scores, at))
        at, all_scores, all_ids = at[order], all_scores[order], all_ids[order]
        again = np.append(False, (at[1:] == at[:-1]) & (all_scores[1:] == all_scores[:-1]) & (all_ids[1:] == all_ids[:-1]))
        again &= all_scores != NONE
        at, all_scores, all_ids = at[~again], all_scores[~again], all_ids[~again]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        best = place < asks.most
        self.scores[rows[touched]], self.ids[rows[touched]] = NONE, 0
        self.scores[rows[at[best]], place[best]] = all_scores[best]
        self.ids[rows[at[best]], place[best]] = all_ids[best]


def distinct_rows(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Indexes of the rows without repeats."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)[1]


def walk_lists(results: Results, clusters: list[Cluster], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """One sorted list for each cluster, walked by its anchors until each is certain of its results."""
    asks = results.asks
    units, lengths = directions(vectors)
    _, reach = directions(asks.vectors)
    by_owner = np.argsort(asks.owner, kind="stable")
    first = np.searchsorted(asks.owner[by_owner], np.arange(len(asks.anchor_ids) + 1))
    for cluster in clusters:
        apart = np.arccos(np.clip(units[:, :len(cluster.centre)] @ cluster.centre, -1, 1))
        bound = lengths * np.cos(np.maximum(apart - cluster.angle - 1e-7, 0))
        order = np.argsort(-bound, kind="stable")
        rows = np.concatenate([by_owner[first[m]:first[m + 1]] for m in cluster.members])
        for start in range(0, len(order), STRIDE):
            most = reach[asks.owner[rows]] * bound[order[start]]
            rows = rows[(most + 1e-6 * np.abs(most) + 1e-6 >= results.least_wanted(rows)) & (asks.low[rows] <= asks.high[rows])]
            if not len(rows):
                break
            part = order[start:start + STRIDE]
            anchors, place = np.unique(asks.owner[rows], return_inverse=True)
            results.add(rows, products(asks.vectors[anchors], vectors[part])[place], ids[part], labels[part])


def best_matches(vectors: DataFrame, asks: Asks) -> DataFrame:
    """The best candidates of every ask over all of ``vectors``: ``anchor_id``, ``ask``, ``other_id``, ``score``."""
    clusters = cluster_anchors(asks.vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = Results(asks)
        for batch in slices(batches, SLICE_ROWS):
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = matrix(batch.column(2), asks.vectors.shape[1])
            kept = distinct_rows(ids, labels, rows)
            if rows.shape[1] > asks.vectors.shape[1]:  # what an anchor lacks scores nothing, but the bound may use it
                rows = rows[:, :asks.vectors.shape[1]]
            walk_lists(results, clusters, ids[kept], labels[kept], rows[kept])
        row, place = np.nonzero(results.scores != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asks.anchor_ids[asks.owner[row]]), pa.array(asks.number[row], pa.int32()),
             pa.array(results.ids[row, place]), pa.array(results.scores[row, place])],
            names=["anchor_id", "ask", "other_id", "score"])

    ranked = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "other_id")
    return vectors.mapInArrow(search, FOUND).distinct().withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= asks.most)


def hard_negatives(items: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    ``items`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on ``vec_id``. The score of two rows is
    the inner product of their components ``floor(scale * x)``; higher scores come first, then smaller ids. An
    anchor's positives are its best other rows of the same label. A positive's negatives are the best rows of other
    labels that score at most as much as it does and at least ``least_percent`` of that.

    Rows with a null id, label, vector or component or a component that is not finite take no part. Shorter vectors
    count as ending in zeros. Equal rows count once; of rows that repeat an anchor's id, the one with the smallest label,
    then vector, is the anchor. Nothing comes back for an empty table or where no row fits.
    """
    vectors = written(whole_vectors(items, scale), "vectors")
    wanted = vectors.where(anchors)
    groups = -(-wanted.count() // GROUP_ANCHORS)
    chosen = written(wanted.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector", F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1))).alias("group")), "anchors")
    found = None
    for group in range(groups):
        table = chosen.where(F.col("group") == group).orderBy("vec_id").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
        count = len(ids)
        rows = matrix(table.column("vector"))
        same = Asks(ids, labels, rows, np.arange(count), np.zeros(count, np.int32), np.full(count, NONE),
                    np.full(count, np.iinfo(np.int64).max), True, positives)
        near = written(best_matches(vectors, same), f"positives{group}")
        pairs = near.select("anchor_id", "rank", "score").orderBy("anchor_id", "rank").toArrow()
        high = pairs.column("score").to_numpy()
        low = -((-least_percent * high) // 100)
        other = Asks(ids, labels, rows, np.searchsorted(ids, pairs.column("anchor_id").to_numpy()), pairs.column("rank").to_numpy(),
                     low, high, False, negatives)
        far = best_matches(vectors, other).withColumnsRenamed({"other_id": "negative_id", "score": "negative_score"})
        named = near.select("anchor_id", F.col("rank").alias("ask"), F.col("other_id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        part = written(far.join(named, ["anchor_id", "ask"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), f"negatives{group}")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return items.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                      "positive_score long, negative_score long")
    return found
