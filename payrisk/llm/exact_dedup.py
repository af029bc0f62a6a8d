"""Exact deduplication that treats frequent texts apart.

A frequent-items sketch (Misra-Gries counters) names the few digests that may
hold many rows. Their exact counts and surviving ids are worked out with
map-side aggregation and broadcast, so rows of huge copy groups are decided
where they are read. All other digests take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import lower_ascii, written

# Bounds the broadcast: at most this many digests are ever treated as frequent.
FREQUENT_DIGESTS = 256
SKETCH_COUNTERS = 8192


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of ``text`` with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))).cast("binary"), 256)


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Exact ``group_size`` and ``keep_id`` of the digests that the sketch finds frequent.

    The sketch never misses a digest that holds more than a few ten-thousandths of the rows.
    """
    found = digests.agg(F.expr(
        f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})").alias("top"))
    candidates = found.select(F.explode("top").alias("t")).where("t.count > 1").select(
        F.col("t.item").alias("text_sha256"))
    return digests.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. The largest id of
    a group stays. A null id loses to any other; a group of null ids only has a null ``keep_id`` and stays.
    Rows that repeat id and text are one document: all carry the same verdict. An empty table gives no rows.
    """
    digests = written(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                      "digests")
    frequent = written(frequent_digests(digests), "frequent")
    marked = digests.join(F.broadcast(frequent), "text_sha256", "left")
    decided = marked.where(F.col("group_size").isNotNull())
    rest = marked.where(F.col("group_size").isNull()).drop("keep_id", "group_size")
    groups = rest.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return decided.unionByName(rest.join(groups, "text_sha256")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged, exactly one for each distinct text.

    Copies of frequent texts are dropped before the shuffle; the row numbering then settles the rest.
    """
    digest, keep, rank = "__text_sha256", "__keep_id", "__copy"
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    frequent = written(frequent_digests(written(digests, "digests")), "frequent").select(
        F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep), F.lit(True).alias("__frequent"))
    marked = docs.withColumn(digest, text_digest(F.col(text_col))).join(F.broadcast(frequent), digest, "left")
    left = marked.where(F.col("__frequent").isNull() | F.col(id_col).eqNullSafe(F.col(keep)))
    order = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    return left.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(
        *[F.col(f"`{c}`") for c in docs.columns])
