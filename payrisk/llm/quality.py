"""Document quality with naive Bayes support vectors.

Indicators of n-grams are scaled by the log ratio of how often the two classes
show them; a linear hinge-loss model is then fitted on these values by dual
coordinate descent. A logistic curve fitted on rows kept out of the training
turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices
from payrisk.llm.ngrams import CharNgrams, document_frequencies, sampled

NGRAMS = CharNgrams(bits=16, orders=(1, 2, 3), lower=False)
# One feature for each power of two up to which a text repeats the word just before.
REPEATS = 12
FEATURES = NGRAMS.size + REPEATS
GOOD, POOR = "1", "0"


def indicators(text: str | None) -> np.ndarray:
    """The character n-grams of ``text``, then the word pairs that say one word twice, by how many there are."""
    words = (text or "").split()
    pairs = sum(map(str.__eq__, words, words[1:]))
    return np.append(NGRAMS.present(text), NGRAMS.size + np.arange(min(pairs.bit_length(), REPEATS)))


@dataclass
class QualityModel:
    """Class log-count ratios, hinge-loss weights, intercept, and the logistic curve over the margin."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        features, values = scaled(text, self.ratios)
        margin = float(values @ self.weights[features]) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -40, 40))))


def scaled(text: str | None, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``text`` and their log-count ratios, scaled to length 1."""
    features = indicators(text)
    values = ratios[features]
    return features, values / max(np.sqrt(values @ values), 1e-12)


def train_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 4.0,
                epochs: int = 12, seed: int = 5) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; ``signs`` are 1 and -1. Returns weights and intercept."""
    weights, intercept, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in random.permutation(len(rows)):
            features, values = rows[row]
            slack = signs[row] * (values @ weights[features] + intercept) - 1
            best = min(max(dual[row] - slack / (values @ values + 1), 0.0), cost)
            step = (best - dual[row]) * signs[row]
            if step:
                weights[features] += step * values
                intercept += step
                dual[row] = best
    return weights, intercept


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to the chance of a good document, by Newton steps."""
    if not good.any() or good.all():
        return 1.0, 0.0
    # Targets stop short of 0 and 1, so that separable margins keep a finite slope.
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design, curve = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -40, 40)))
        bend = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, design.T @ (targets - chance) - 1e-3 * curve)
        curve = curve + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, ratios: np.ndarray) -> QualityModel:
    """Fit the margin on four fifths of the rows (features and their values) and the curve on the rest."""
    kept = np.arange(len(rows)) % 5 == 4
    signs = np.where(good, 1.0, -1.0)
    weights, intercept = train_hinge([r for r, k in zip(rows, kept, strict=True) if not k], signs[~kept], FEATURES)
    margins = np.array([values @ weights[features] + intercept for features, values in rows])
    return QualityModel(ratios, weights, intercept, *fit_curve(margins[kept], good[kept]))


def log_count_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    return np.log((good + 1) / (good + 1).sum()) - np.log((poor + 1) / (poor + 1).sum())


def thinning(counts: dict[str, int], rows_per_class: int) -> float:
    """By how much sampling lowered the log odds of a good document; 0 if both classes kept the same share."""
    good, poor = (min(1.0, rows_per_class / max(counts.get(label, 0), 1)) for label in (GOOD, POOR))
    return float(np.log(poor / good))


def fit_quality_model(labelled: DataFrame, rows_per_class: int = 4000) -> QualityModel:
    """Fit on a table of ``doc_id``, ``text`` and ``label`` (1 good, 0 poor); other labels are ignored.

    Log-count ratios cover all rows. The hinge-loss weights are fitted in one task on about
    ``rows_per_class`` documents of each class, held as features, not texts. A class that was thinned out more
    gets its weight back in the curve, so a score means the same chance for tables of any size. Without labels
    every text scores 0.5.
    """
    known = labelled.where(F.col("label").cast("int").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int").cast("string"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, 0.0)
    shown = document_frequencies(known, indicators, FEATURES, [GOOD, POOR])
    ratios = log_count_ratios(shown[GOOD], shown[POOR])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in slices(batches, 64):
            rows += [scaled(text, ratios) for text in batch.column(0).to_pylist()]
            labels += batch.column(1).to_pylist()
        model = fit_rows(rows, np.array([label == GOOD for label in labels], bool), ratios)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.astype("<f8").tobytes()], pa.binary()),
             *(pa.array([x], pa.float64()) for x in (model.intercept, model.slope, model.shift))],
            names=["weights", "intercept", "slope", "shift"])

    fitted = sampled(known, counts, rows_per_class).select("text", "label", "doc_id").repartition(1).sortWithinPartitions(
        F.xxhash64(F.col("doc_id").cast("string")), "label").mapInArrow(
        fit, "weights binary, intercept double, slope double, shift double").first()
    return QualityModel(ratios, np.frombuffer(fitted["weights"], "<f8"), fitted["intercept"], fitted["slope"],
                        fitted["shift"] + thinning(counts, rows_per_class))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and ``name``, a score from 0 to 1; a column already called that is replaced.

    The text alone decides; its whole length counts. Null and empty texts are scored like any other, by the
    model's intercept and the n-gram of their frame.
    """
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != name), T.StructField(name, T.DoubleType())])
    kept = [f.name for f in schema.fields[:-1]]
    place = kept.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [model.score(text) for text in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*kept, name])

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(predict, schema)


def drop_poor(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, columns unchanged."""
    name = "__quality_score"
    return score_quality(docs, model, text_col, name).where(F.col(name) >= least).select(
        *[F.col(f"`{c}`") for c in docs.columns])
