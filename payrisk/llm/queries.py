"""Jobs of ``(spark, folder)`` over the tables ``documents``, ``labels`` and ``pages``.

Each runs one operator with its production settings on the whole table and
returns ids, counts and digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (exact_dedup, fingerprints, language, main_text, mixing, near_dedup, packing, passages, quality,
                         secret_scan)
from payrisk.llm.common import id_fold, read_documents

GOOD_FROM = 0.3
BROADCAST_LABELS = 4_000_000  # ids and labels of 16 bytes each


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder)
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = language.fit_language_model(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label")))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.label_copies(read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's token ids lies in the packed sequences."""
    return packing.pack_documents(read_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How a document's fingerprint changes when its last quarter is replaced."""
    return fingerprints.fingerprint_edits(read_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken")


def labelled_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the documents whose quality may be learned from.

    Up to ``BROADCAST_LABELS`` labels go to the documents; only more of them make the texts move.
    """
    known = labels.where(id_fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    small = known.count() <= BROADCAST_LABELS
    return docs.select("doc_id", "text").join(F.broadcast(known) if small else known, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, folder)
    model = quality.fit_quality_model(labelled_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and what is left."""
    return passages.remove_repeats(read_documents(spark, folder), keep_text=False)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by four fifths."""
    return near_dedup.near_duplicates(read_documents(spark, folder), shingle_words=2)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.find_secrets(read_documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = found.withColumn("base", F.filter("found", lambda s: s["base"]))
    return base.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                       listed("found").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, learned from pages that mark their article themselves."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = main_text.fit_main_text(main_text.marked_articles(main_text.sampled_pages(pages)))
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
