"""From raw documents to a training mix.

Each stage takes (spark, docs, folder) and returns the rows that go on: documents
of poor quality go, boilerplate lines of a source go from its documents, one
document of each group of similar ones stays, documents with benchmark items go,
and the rest is repeated to the target weights of the sources. ``folder`` holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import decontaminate, line_dedup, mixing, near_dedup, quality
from saldo.llm.queries import ACCEPT_QUALITY, held_out, table
from saldo.session import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return quality.accepted(docs, quality.fit(docs, table(spark, folder, "labels"), ~held_out()), ACCEPT_QUALITY)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats; n_chars follows the text."""
    cleaned = line_dedup.without_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_dedup.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources in several passes."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", own_lines),
    ("near duplicates", one_of_similar),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", weighted_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder before the next stage reads it."""
    docs = table(spark, folder, "documents")
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
