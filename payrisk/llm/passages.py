"""Removal of passages that repeat across or within documents.

Every run of ``WINDOW_WORDS`` words is an edge of a De Bruijn graph over word
runs. An edge that occurs in several documents belongs to the first of them; in
the others, neighbouring edges whose first places in the owner are neighbours too
form a path without branches and are compacted into one span. A span's words are
then compared with those at its place in the owner before anything is removed.

Only edges that can repeat are shuffled: each edge contains a shorter run that
its own words single out (the one with the smallest hash), and an edge whose
shorter run is in one document only cannot be in two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import slices, written
from payrisk.llm.shingles import run_hashes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 10


def edges_and_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every edge and of the shorter run that stands for it."""
    edges = run_hashes(words, WINDOW_WORDS)
    if not len(edges):
        return edges, edges
    smallest, reach, wanted = run_hashes(words, ANCHOR_WORDS), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < wanted:  # the minimum over 2, 4, 8, ... neighbours, then over all that an edge holds
        step = min(reach, wanted - reach)
        smallest, reach = np.minimum(smallest[:-step], smallest[step:]), reach + step
    return edges, smallest


def first_in_document(edges: np.ndarray) -> np.ndarray:
    """Whether each edge is the first of its kind in the document."""
    ordered = np.sort(edges)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.ones(len(edges), bool)
    first = np.zeros(len(edges), bool)
    first[np.unique(edges, return_index=True)[1]] = True
    return first


def kept_words(words: list[bytes], removable: np.ndarray) -> list[bytes]:
    """``words`` without those that a removable edge covers."""
    cover = np.zeros(len(words) + 1, np.int64)
    cover[:len(removable)] += removable
    cover[WINDOW_WORDS:WINDOW_WORDS + len(removable)] -= removable
    covered = np.cumsum(cover[:len(words)]) > 0
    return [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]


def _per_document(batches: Iterator[pa.RecordBatch], names: list[str],
                  describe: Callable[[dict, np.ndarray], Iterator[tuple]], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Apply ``describe(row, word hashes)`` to each document and gather its output rows."""
    for batch in slices(batches):
        columns = {name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
        hashes, counts = word_hashes(columns["text"], lower=False)
        rows = [out for row, words in zip(range(batch.num_rows), np.split(hashes, np.cumsum(counts)[:-1]), strict=True)
                for out in describe({name: column[row] for name, column in columns.items()}, words)]
        arrays = [pa.array(list(column), kind) for column, kind in zip(zip(*rows, strict=True), types, strict=False)]
        yield pa.RecordBatch.from_arrays(arrays or [pa.array([], kind) for kind in types], names=names)


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def first_place(edges: np.ndarray) -> int:
    """The place of a text's first edge; the next edges count on from it.

    The upper half is a digest of the text, so places in different texts under one id are never neighbours.
    """
    return int(edges @ np.arange(1, len(edges) + 1, dtype=np.uint64)) >> 33 << 32


def shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its anchors that other documents have too."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch.column(1).to_pylist(), lower=False)
            found = [np.unique(edges_and_anchors(words)[1]) for words in np.split(hashes, np.cumsum(counts)[:-1])]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(signed(np.concatenate(found)), pa.int64())],
                names=["doc_id", "anchor"])

    each = written(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        anchors, "doc_id long, anchor long"), "anchors")
    several = each.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    return each.join(several.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def repeated_paths(shared: DataFrame) -> DataFrame:
    """Spans of later documents that repeat an earlier one: ``doc_id``, ``start``, ``edges``, ``owner``, ``owner_place``.

    ``start`` counts words, ``edges`` the windows of the path, ``owner_place`` is where its first lies in the owner.
    """
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch.column(1).to_pylist(), lower=False)
            ids, places, found = [], [], []
            for row, words in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
                edges, anchors = edges_and_anchors(words)
                wanted = batch.column(2)[row].values.to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(np.isin(signed(anchors), wanted) & first_in_document(edges))
                ids.append(np.full(len(starts), row))
                places.append(first_place(edges) + starts)
                found.append(signed(edges[starts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(places), pa.int64()),
                 pa.array(np.concatenate(found), pa.int64())], names=["doc_id", "place", "edge"])

    edges = shared.select("doc_id", "text", "anchors").mapInArrow(candidates, "doc_id long, place long, edge long")
    owners = edges.groupBy("edge").agg(
        F.min("doc_id").alias("owner"), F.min_by("place", "doc_id").alias("owner_place"),
        F.count(F.lit(1)).alias("documents")).where("documents > 1").drop("documents")
    later = edges.join(owners, "edge").where("doc_id > owner").drop("edge")
    along = Window.partitionBy("doc_id").orderBy("place")
    follows = (F.lag("place").over(along) == F.col("place") - 1) & (F.lag("owner").over(along) == F.col("owner")) & (
        F.lag("owner_place").over(along) == F.col("owner_place") - 1)
    numbered = later.withColumn("opens", F.coalesce((~follows).cast("int"), F.lit(1))).withColumn(
        "path", F.sum("opens").over(along))
    return numbered.groupBy("doc_id", "path").agg(
        F.min("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("start"),
        F.count(F.lit(1)).cast("int").alias("edges"), F.min("owner").alias("owner"),
        F.min("owner_place").alias("owner_place")).drop("path")


def owner_words(paths: DataFrame, shared: DataFrame) -> DataFrame:
    """The digest of the words at each path's place in its owner."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def describe(row: dict, hashes: np.ndarray) -> Iterator[tuple]:
            words, edges = (row["text"] or "").encode("utf-8", "surrogatepass").split(), run_hashes(hashes, WINDOW_WORDS)
            first = first_place(edges)
            for path in row["paths"]:
                if 0 <= (start := path["owner_place"] - first) < len(edges):
                    yield row["doc_id"], path["owner_place"], path["edges"], span_digest(words, start, path["edges"])

        return _per_document(batches, ["owner", "owner_place", "edges", "digest"], describe,
                             [pa.int64(), pa.int64(), pa.int32(), pa.binary()])

    asked = paths.select("owner", "owner_place", "edges").distinct().groupBy("owner").agg(
        F.collect_list(F.struct("owner_place", "edges")).alias("paths"))
    return shared.select(F.col("doc_id").alias("owner"), "text").join(asked, "owner").select(
        F.col("owner").alias("doc_id"), "text", "paths").mapInArrow(
        read, "owner long, owner_place long, edges int, digest binary")


def span_digest(words: list[bytes], start: int, edges: int) -> bytes:
    return hashlib.blake2b(b" ".join(words[start:start + edges + WINDOW_WORDS - 1]), digest_size=16).digest()


def remove_repeats(docs: DataFrame, keep_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of 20 words that also starts earlier.

    Earlier is a smaller id, or the same document further up; runs are judged on the input. One row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and,
    with ``keep_text``, ``kept_text``. Words are runs of characters other than ASCII white space, unchanged.
    Null, empty and short texts lose nothing. Ids are integers; rows without an id are only compared with
    themselves, and rows that share an id never with each other. An empty table gives no rows.
    """
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"

    def finished(row: dict, hashes: np.ndarray, spans: list[dict]) -> tuple:
        words = (row["text"] or "").encode("utf-8", "surrogatepass").split()
        removable = ~first_in_document(run_hashes(hashes, WINDOW_WORDS))
        for span in spans:
            if span_digest(words, span["start"], span["edges"]) == span["digest"]:
                removable[span["start"]:span["start"] + span["edges"]] = True
        left = kept_words(words, removable) if removable.any() else words
        text = b" ".join(left)
        return (row["doc_id"], len(words), len(words) - len(left), hashlib.sha256(text).hexdigest(),
                text.decode("utf-8", "replace") if keep_text else None)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def describe(row: dict, hashes: np.ndarray) -> Iterator[tuple]:
            if row["anchors"]:
                yield row["doc_id"], None, None, None, None, row["text"], row["anchors"]
            else:
                yield *finished(row, hashes, []), None, None

        return _per_document(batches, [*names, "text", "anchors"], describe,
                             [*kinds, pa.string(), pa.list_(pa.int64())])

    def last_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def describe(row: dict, hashes: np.ndarray) -> Iterator[tuple]:
            yield finished(row, hashes, row["spans"] or [])

        return _per_document(batches, names, describe, kinds)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sorted_out = written(source.join(shared_anchors(source), "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(
        first_pass, f"{schema}, text string, anchors array<long>"), "sorted_out")
    shared = sorted_out.where("anchors IS NOT NULL")
    paths = written(repeated_paths(shared), "paths")
    spans = paths.join(owner_words(paths, shared), ["owner", "owner_place", "edges"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "edges", "digest")).alias("spans"))
    rest = shared.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        last_pass, schema)
    out = sorted_out.where("anchors IS NULL").select(*names).unionByName(rest)
    return out if keep_text else out.drop("kept_text")
