"""Document fingerprints by winnowing.

Every run of ``GRAM_WORDS`` words gets a polynomial hash. Of each window of
``WINDOW_GRAMS`` neighbouring hashes the smallest is kept, the rightmost of equal
ones, together with its position. Any passage of ``GRAM_WORDS + WINDOW_GRAMS - 1``
words that two texts share therefore leaves at least one common hash in both
fingerprints. Everything is built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import WORD

GRAM_WORDS = 3
WINDOW_GRAMS = 4
_MODULUS = (1 << 31) - 1
_BASE = 1_000_003
# A hash and its position share one long: the position counts down, so the smallest long is the rightmost.
_PLACES = 1 << 32


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the winnowed hashes with their word positions, one long each; an empty text has none."""
    words, grams = f"__{out}_words", f"__{out}_grams"

    def at(array: str, place: Column) -> Column:
        return F.get(F.col(array), place)

    def gram(value: Column, place: Column) -> Column:
        for ahead in range(1, GRAM_WORDS):  # past the end of the text, missing words count as 0
            value = (value * _BASE + F.coalesce(at(words, place + ahead), F.lit(0))) % _MODULUS
        return value * _PLACES + (F.lit(_PLACES - 1) - place)

    def smallest(value: Column, place: Column) -> Column:
        return F.least(value, *[at(grams, place + ahead) for ahead in range(1, WINDOW_GRAMS)])

    windows = F.greatest(F.size(grams) - (WINDOW_GRAMS - 1), F.lit(1))
    return df.withColumn(words, F.transform(
        F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)),
        lambda word: F.pmod(F.xxhash64(word), F.lit(_MODULUS)))).withColumn(
        grams, F.transform(words, gram)).withColumn(
        out, F.array_distinct(F.transform(F.slice(grams, 1, windows), smallest))).drop(words, grams)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32)))


def as_text(fingerprint: Column) -> Column:
    """``hash:position`` of each kept hash, in order of position, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(
        ":", F.shiftright(x, 32), F.lit(_PLACES - 1) - x.bitwiseAND(F.lit(_PLACES - 1)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two hash sets over all their hashes; 1 if both are empty."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def next_to_each_other(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``block``, ``borrowed``: ranges of ids that one task can order.

    Each block also holds a borrowed copy of the document after its last one (after the very last comes the
    first), so whoever looks ahead needs no other block. Blocks and documents per block both grow with the
    square root of the table.
    """
    span = docs.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = int(span["lo"] or 0), int(span["hi"] or 0)
    width = max(1, -(-(hi - lo + 1) // max(1, 4 * math.isqrt(span["n"]))))
    # A division of doubles cannot overflow and keeps the order of ids; rows without an id come first.
    blocks = docs.withColumn("block", F.coalesce(
        F.floor(F.col("doc_id") / F.lit(width)), F.lit(-(1 << 63))).cast("long"))
    firsts = blocks.groupBy("block").agg(F.min("doc_id").alias("first_id"))
    before = F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy()))
    lent = F.broadcast(firsts.select("first_id", before.alias("to_block")))
    borrowed = docs.join(lent, F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "doc_id", "text", F.col("to_block").alias("block"), F.lit(True).alias("borrowed"))
    return blocks.withColumn("borrowed", F.lit(False)).unionByName(borrowed)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, whose last quarter comes from the next document.

    One row per input row: ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``. The next document is the one with the next larger integer id; after the
    last comes the first. A null text counts as empty; two empty texts are alike (1). Null ids come first;
    rows with equal ids are ordered by text. An empty table gives no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    placed = with_fingerprint(next_to_each_other(source).repartition("block"), "text", "marks")
    following = Window.partitionBy("block").orderBy("borrowed", "doc_id", "text")
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = placed.withColumn("next_text", F.lead("text").over(following)).withColumn(
        "next_marks", F.lead("marks").over(following)).where(~F.col("borrowed")).withColumn(
        "n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                           F.substring("next_text", F.lit(1), cut)))
    compared = with_fingerprint(edited, "edited", "edited_marks").withColumn("own", hashes(F.col("marks")))
    return compared.select(
        "doc_id", "n_chars", "edited", as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("own"), hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(F.col("own"), hashes(F.col("next_marks"))).alias("near_next"))
