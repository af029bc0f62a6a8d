"""Hashed character n-grams of whole texts, and their document frequencies over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import slices


@dataclass(frozen=True)
class CharNgrams:
    """Counts of character n-grams, each hashed to one of ``2 ** bits`` features."""

    bits: int
    orders: tuple[int, ...]
    lower: bool

    @property
    def size(self) -> int:
        return 1 << self.bits

    def codes(self, text: str | None) -> np.ndarray:
        """The feature of every n-gram of ``text`` (framed by spaces), order by order."""
        framed = f" {text or ''} "
        points = np.frombuffer((framed.lower() if self.lower else framed).encode("utf-32-le", "surrogatepass"), "<u4")
        found, gram = [], np.zeros(len(points), np.uint32)
        for order in range(1, max(self.orders) + 1):
            if order > len(points):
                break
            gram = (gram[:len(points) - order + 1] * np.uint32(0x01000193)) ^ points[order - 1:]
            if order in self.orders:
                found.append((gram + np.uint32(order)) * np.uint32(0x9E3779B1) >> np.uint32(32 - self.bits))
        return np.concatenate(found)

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The features that occur in ``text``, ascending, and how often."""
        total = np.bincount(self.codes(text), minlength=self.size)
        present = np.flatnonzero(total)
        return present, total[present]

    def present(self, text: str | None) -> np.ndarray:
        """The features that occur in ``text``, ascending."""
        seen = np.zeros(self.size, bool)
        seen[self.codes(text)] = True
        return np.flatnonzero(seen)


def document_frequencies(docs: DataFrame, features: Callable[[str | None], np.ndarray], size: int,
                         groups: list[str]) -> dict[str, np.ndarray]:
    """For each group, in how many of its documents each of ``size`` features occurs.

    ``docs`` has the columns ``text`` and ``label``; all rows and whole texts count. Each task sums its own
    documents, so what is shuffled and returned is bounded by groups x features.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if label not in sums:
                    sums[label] = np.zeros(size, np.int64)
                sums[label][features(text)] += 1
        for label, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                 pa.array(total[seen], pa.int64())], names=["label", "feature", "documents"])

    rows = docs.select("text", "label").mapInArrow(count, "label string, feature long, documents long").groupBy(
        "label", "feature").agg(F.sum("documents").alias("documents")).toArrow()
    out = {group: np.zeros(size) for group in groups}
    labels = np.array(rows.column("label").to_pylist(), dtype=object)
    for group in groups:
        mine = labels == group
        out[group][rows.column("feature").to_numpy()[mine]] = rows.column("documents").to_numpy()[mine]
    return out


def sampled(docs: DataFrame, counts: dict[str, int], rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, picked by a hash of ``doc_id``; smaller labels stay whole."""
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, F.lit(rows_per_label / max(count, 1))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(29)), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(draw < share)
