"""Token counts that follow edits.

A document's text is cut at white space into leaves of some hundred characters; a
segment tree over their token counts holds the total at its root. An edit
re-encodes only the leaves it touches, and the leaf before when the edit starts
at a leaf's first character, where words could grow together. Then only the sums
above these leaves change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices
from payrisk.llm.tokens import ChunkEncoder, read_vocabulary

LEAF_CHARS = 400
_SPACE = re.compile(r"[\x20\t\r\n]")
TREE_COLUMNS = [("leaf_chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))]


def cut_leaves(text: str) -> list[str]:
    """``text`` in leaves that start at white space and reach ``LEAF_CHARS``; text without any is one leaf."""
    leaves, start = [], 0
    while space := _SPACE.search(text, start + LEAF_CHARS):
        leaves.append(text[start:space.start()])
        start = space.start()
    return [*leaves, text[start:]]


def build_tree(counts: list[int]) -> np.ndarray:
    """A segment tree in one array: the root at 1, the leaves in the last half, 0 where there is none."""
    width = 1 << max(0, len(counts) - 1).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width:width + len(counts)] = counts
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def set_leaf(sums: np.ndarray, leaf: int, count: int) -> None:
    node = len(sums) // 2 + leaf
    change = count - sums[node]
    while node and change:
        sums[node] += change
        node //= 2


def edit_text(text: str, leaf_chars: np.ndarray, sums: np.ndarray, start: int, removed: int, inserted: str,
              encoder: ChunkEncoder) -> tuple[str, np.ndarray, np.ndarray, int]:
    """The text, leaves and tree after one edit, and how many characters were encoded again.

    A region that outgrows its leaves gets more of them, and the tree is built anew from the known counts.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    ends = np.cumsum(leaf_chars)
    first = min(int(np.searchsorted(ends, start, side="right")), len(ends) - 1)
    last = min(max(first, int(np.searchsorted(ends, end, side="left"))), len(ends) - 1)
    while first and start <= ends[first - 1]:  # the edit touches the leaf's first character
        first -= 1
    begin = int(ends[first - 1]) if first else 0
    region = text[begin:start] + inserted + text[end:int(ends[last])]
    leaves = cut_leaves(region)
    leaves += [""] * (last - first + 1 - len(leaves))
    counts = [len(ids) // 4 for ids in encoder.encode(leaves)]
    if len(leaves) == last - first + 1:
        for leaf, (part, count) in enumerate(zip(leaves, counts, strict=True), first):
            leaf_chars[leaf] = len(part)
            set_leaf(sums, leaf, count)
    else:
        known = sums[len(sums) // 2:][:len(leaf_chars)]
        sums = build_tree([*known[:first], *counts, *known[last + 1:]])
        leaf_chars = np.array([*leaf_chars[:first], *map(len, leaves), *leaf_chars[last + 1:]], np.int32)
    return text[:start] + inserted + text[end:], leaf_chars, sums, len(region)


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and the token tree of each text: ``leaf_chars`` and ``sums`` (total at index 1).

    A null or empty text has a tree with total 0. Columns named like the tree's are replaced.
    """
    vocabulary = read_vocabulary(tokenizer_dir)
    tree = [name for name, _ in TREE_COLUMNS]
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in tree])
    place = source.columns.index(text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(vocabulary)
        for batch in slices(batches):
            leaves = [cut_leaves(text or "") for text in batch.column(place).to_pylist()]
            counts = iter([len(ids) // 4 for ids in encoder.encode([leaf for text in leaves for leaf in text])])
            sums = [build_tree([next(counts) for _ in text]) for text in leaves]
            chars = [[len(leaf) for leaf in text] for text in leaves]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, kind) for x, (_, kind) in zip((chars, sums), TREE_COLUMNS, strict=True))],
                names=[*batch.schema.names, *tree])

    return source.mapInArrow(build, T.StructType([
        *source.schema.fields, T.StructField("leaf_chars", T.ArrayType(T.IntegerType())),
        T.StructField("sums", T.ArrayType(T.LongType()))]))


def apply_edits(counted: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text",
                edits_col: str = "edits") -> DataFrame:
    """``counted`` after its edits: text and tree changed, ``encoded_chars`` added.

    ``edits`` holds structs (``start``, ``removed``, ``inserted``) in code points, applied in order, each to the
    text that the one before left; null counts as none, positions outside the text as its nearest end. The
    result can be edited again once it has new ``edits``.
    """
    vocabulary = read_vocabulary(tokenizer_dir)
    source = counted.select(*[F.col(f"`{c}`") for c in counted.columns if c != "encoded_chars"])
    names = source.columns

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(vocabulary)
        for batch in slices(batches):
            texts, edits, chars, sums = (batch.column(names.index(c)).to_pylist()
                                         for c in (text_col, edits_col, "leaf_chars", "sums"))
            encoded = []
            for row, asked in enumerate(edits):
                total = 0
                if asked:
                    leaf_chars, tree = np.array(chars[row], np.int32), np.array(sums[row], np.int64)
                    for edit in asked:
                        texts[row], leaf_chars, tree, size = edit_text(
                            texts[row] or "", leaf_chars, tree, edit["start"], edit["removed"], edit["inserted"] or "", encoder)
                        total += size
                    chars[row], sums[row] = leaf_chars, tree
                encoded.append(total)
            changed = {text_col: pa.array(texts, pa.string()),
                       **{n: pa.array(x, k) for x, (n, k) in zip((chars, sums), TREE_COLUMNS, strict=True)}}
            yield pa.RecordBatch.from_arrays([*(changed.get(n, batch.column(i)) for i, n in enumerate(names)),
                                              pa.array(encoded, pa.int64())], names=[*names, "encoded_chars"])

    fields = [T.StructField(f.name, T.StringType()) if f.name == text_col else f for f in source.schema.fields]
    return source.mapInArrow(change, T.StructType([*fields, T.StructField("encoded_chars", T.LongType())]))
