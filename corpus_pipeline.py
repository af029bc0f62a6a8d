"""The training-corpus pipeline: raw documents in, packed token sequences out.

Poor documents go, then exact copies, then all but one of each group of near
copies; the rest is mixed to source weights and packed. Each stage's result is
written below the shared folder and read back as the next one's input; the
sequences are written by length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.common import read_documents, written
from payrisk.llm.exact_dedup import drop_copies
from payrisk.llm.mixing import repeat_by_weight
from payrisk.llm.near_dedup import drop_near_duplicates
from payrisk.llm.packing import bucketed, pack_documents
from payrisk.llm.quality import drop_poor, fit_quality_model
from payrisk.llm.queries import GOOD_FROM, labelled_quality
from payrisk.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return drop_poor(docs, fit_quality_model(labelled_quality(docs, labels)), GOOD_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each exact text."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and half as many words again by source weight."""
    return repeat_by_weight(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("exact copies", keep_distinct), ("near copies", keep_dissimilar),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return bucketed(STAGES[-1][1](spark, docs, folder), os.path.join(run_dir(spark, "corpus"), "sequences"))
