"""Word hashes of whole texts, and what similarity joins keep of a document's shingle set."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str | None], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and how many words each text has.

    Words are runs of characters other than ASCII white space; ``lower`` lower-cases A-Z first.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    words = [(text.lower() if lower else text).split() for text in encoded]
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = [word for text in words for word in text]
    return pd.util.hash_array(flat, categorize=False), np.array([len(text) for text in words], np.int64)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring word runs, from the hashes of both."""
    mixed = (left ^ (left >> np.uint64(31))) * _ODD + right
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; none if there are fewer."""
    if len(words) < length:
        return words[:0]
    whole, power, done, size = None, words, 0, 1
    while True:  # runs of 1, 2, 4, ... words, joined along the binary digits of the length
        if length & size:
            whole = power if whole is None else join_hashes(whole[:len(power) - done], power[done:][:len(whole)])
            done += size
        size *= 2
        if size > length:
            return whole[:len(words) - length + 1]
        half = size // 2
        power = join_hashes(power[:-half], power[half:])


def shingle_signatures(docs: DataFrame, shingle_words: int, minima: int, seed: int = 11) -> DataFrame:
    """What a similarity join needs of each document (``doc_id``, ``text``), one row each.

    ``n_shingles``: distinct runs of ``shingle_words`` words (the whole text as one if it has fewer, none if it
    has no word); ``class``: digest of that set; ``lowest``: its minimum under each of ``minima`` hash
    functions; ``sketch``: their last bytes; ``shingles``: the whole set, ascending, as 32-bit hashes.
    """
    factors = np.random.default_rng(seed).integers(1, 1 << 63, minima, dtype=np.uint64) | np.uint64(1)

    def signature(shingles: np.ndarray) -> np.ndarray:
        blocks = [((shingles[i:i + 4096, None] * factors) >> np.uint64(32)).min(axis=0)
                  for i in range(0, len(shingles), 4096)]
        return np.min(blocks, axis=0).astype(np.uint32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch.column(1).to_pylist(), lower=True)
            sizes, classes, lowest, sketches, sets = [], [], [], [], []
            for words in np.split(hashes, np.cumsum(counts)[:-1]):
                shingles = np.unique(run_hashes(words, min(shingle_words, max(1, len(words)))))
                sizes.append(len(shingles))
                if not len(shingles):
                    for column in (classes, lowest, sketches, sets):
                        column.append(None)
                    continue
                minimum = signature(shingles)
                classes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                lowest.append(minimum.view(np.int32))
                sketches.append(minimum.astype(np.uint8).tobytes())
                sets.append(np.unique((shingles >> np.uint64(32)).astype("<u4")).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(lowest, pa.list_(pa.int32())), pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())],
                names=["doc_id", "n_shingles", "class", "lowest", "sketch", "shingles"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(describe, T.StructType([
        source.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("class", T.BinaryType()),
        T.StructField("lowest", T.ArrayType(T.IntegerType())), T.StructField("sketch", T.BinaryType()),
        T.StructField("shingles", T.BinaryType())]))
