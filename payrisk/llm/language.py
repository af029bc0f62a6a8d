"""Language identification with a sparse linear model.

TF-IDF weights of character n-grams feed a multinomial logistic regression,
trained by follow-the-regularised-leader with L1 and L2 penalties, which leaves
most weights at zero. A temperature fitted on rows kept out of the training
turns its scores into calibrated probabilities.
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

UNDETERMINED = "und"
NGRAMS = CharNgrams(bits=15, orders=(1, 2, 3), lower=True)


@dataclass
class LanguageModel:
    """Weights of each language over the hashed n-grams, inverse document frequencies and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return tfidf(text, self.idf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = self.vector(text)
        chances = softmax(values @ self.weights[features] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of ``text`` and their weights, scaled to length 1."""
    features, counts = NGRAMS.counts(text)
    values = np.log1p(counts) * idf[features]
    return features, values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, classes: int, size: int,
               epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
               seed: int = 5) -> np.ndarray:
    """Follow-the-regularised-leader on sparse rows; returns weights of shape (size, classes)."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def leader(features: np.ndarray) -> np.ndarray:
        pull = z[features]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[features])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in random.permutation(len(rows)):
            features, values = rows[row]
            weights = leader(features)
            error = softmax(values @ weights)
            error[targets[row]] -= 1
            gradient = values[:, None] * error
            past = n[features]
            z[features] += gradient - (np.sqrt(past + gradient ** 2) - np.sqrt(past)) / alpha * weights
            n[features] = past + gradient ** 2
    return leader(np.arange(size))


def fit_temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the weights have not seen."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.02, 10, 120)
    losses = []
    for choice in choices:
        scaled = scores / choice
        scaled = scaled - scaled.max(axis=1, keepdims=True)
        losses.append(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(targets)), targets]))
    return float(choices[int(np.argmin(losses))])


def fit_language_model(labelled: DataFrame, rows_per_language: int = 1200) -> LanguageModel:
    """Fit on a table of ``doc_id``, ``text`` and ``label``; rows without a label are ignored.

    Document frequencies cover all rows. The weights are fitted in one task on about ``rows_per_language``
    documents of each language; every fifth of them sets the temperature instead.
    """
    known = labelled.where(F.col("label").isNotNull() & F.col("text").isNotNull())
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(NGRAMS.size), np.zeros((NGRAMS.size, 0)), 1.0)
    seen = sum(document_frequencies(known, NGRAMS.present, NGRAMS.size, languages).values())
    idf = np.log((1 + sum(counts.values())) / (1 + seen)) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, targets = [], []
        for batch in slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                features, values = tfidf(text, idf)
                rows.append((features.astype(np.int32), values.astype(np.float32)))
                targets.append(languages.index(label))
        order, labels = np.arange(len(rows)), np.array(targets, np.int64)
        kept = order % 5 == 4
        weights = train_ftrl([rows[i] for i in order[~kept]], labels[~kept], len(languages), NGRAMS.size)
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in order[kept]]).reshape(-1, len(languages))
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f4").tobytes()], pa.binary()),
             pa.array([fit_temperature(scores, labels[kept])], pa.float64())], names=["weights", "temperature"])

    fitted = sampled(known, counts, rows_per_language).select("text", "label", "doc_id").repartition(1).sortWithinPartitions(
        F.xxhash64(F.col("doc_id").cast("string")), "label").mapInArrow(fit, "weights binary, temperature double").first()
    weights = np.frombuffer(fitted["weights"], "<f4").reshape(NGRAMS.size, len(languages))
    return LanguageModel(languages, idf, weights, fitted["temperature"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score``.

    The text alone decides; its whole length counts. Null, empty and letterless texts give ``und`` with
    score 0. Of languages with equal scores the first by name wins.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return source.mapInArrow(predict, T.StructType([
        source.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
