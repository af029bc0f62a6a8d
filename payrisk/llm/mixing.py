"""Mixing sources to target shares.

Every source gets a word target: the mix's total divided by weight, never more
than ``max_epochs`` times what the source holds, what is cut being shared again
by weight. Documents get a hash-random key; key ranges within each source are
summed first, so the running word count that decides where a source's budget
ends needs only one range per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import WORD, written

SEED = 17
# Key ranges per source; a source of ten billion documents has a few million in each.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Weights repeat over the sources in code-point order, null last. With sources ordered by how many words per
    unit of weight they may give, the first ones are full and the rest share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))).withColumn(
        "most", F.col("source_size").cast("double") * max_epochs)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # The level if this source and all later ones stayed below their most. It only falls from the first source
    # that does stay below, so that source's level, the true one, is the largest that fits its own source.
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    return weighed.withColumn("level", level).withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("open_level") * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                max_epochs: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` counts the words the mix takes from the document over all epochs: whole epochs first, then
    documents in key order until the source's rounded target is met exactly; the document at the cut gives
    part of its words. A null text has size 0 and gives nothing; null sources form one source; rows that
    repeat an id share a key and are ordered by size. An empty table gives no rows. Results depend only on
    ids, sources and sizes, never on partitioning.
    """
    sized = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col).cast("string"), F.lit(SEED)).alias("key")).withColumn(
        "range", F.pmod(F.shiftright("key", 40), F.lit(KEY_RANGES))), "sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             share, weights, max_epochs)
    offsets = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("s"), F.col("range").alias("g"), "before", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("g")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0).cast("long"), F.least(rest, F.col("size")))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def repeat_by_weight(docs: DataFrame, extra: float = 0.5, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                     id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` once, and ``extra`` times their words again, shared among the sources by weight.

    Columns stay as they are; a document of the second epoch is a second row. The document at a source's cut
    is repeated whole. Rows without an id and texts without words are not repeated.
    """
    taken = mix_sources(docs, extra, weights, 1, id_col, text_col, source_col).where("taken > 0").select(
        F.col("doc_id").alias(id_col)).distinct()
    return docs.unionByName(docs.join(taken, id_col, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns]))
