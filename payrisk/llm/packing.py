"""Packing by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are the binary digits of
its token count, largest first and never above the sequence limit. Every piece
is a sequence of its own, so no sequence crosses documents and none is padded;
a training batch takes sequences of one length. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import slices
from payrisk.llm.tokens import ChunkEncoder, read_vocabulary

DOCUMENT_END = 1


def piece_lengths(tokens: int, limit: int) -> list[int]:
    """``tokens`` as full sequences of ``limit`` (a power of two) and the binary digits of the rest."""
    rest = tokens % limit
    return [limit] * (tokens // limit) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` in the document's ids, ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (always 0).

    Each document's ids end with the id 1, so a null or empty text gives one sequence of one token.
    Repeated rows are packed once each, null ids are kept, other columns are ignored. ``sequence_id`` is
    unique within one computed result; write the result before using it twice.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")
    vocabulary = read_vocabulary(tokenizer_dir)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([
        source.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(vocabulary)
        end = DOCUMENT_END.to_bytes(4, "little")
        for batch in slices(batches):
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, limit):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return source.mapInArrow(pack, schema).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def bucketed(sequences: DataFrame, path: str) -> DataFrame:
    """``sequences`` written to ``path`` with one folder per length, the layout a batch loader reads, and read back."""
    sequences.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(*sequences.columns)
