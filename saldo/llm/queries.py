"""Corpus jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` in full."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import exact_dedup as copies
from saldo.llm import collocations, decontaminate, language, licences, line_dedup, mixing, near_dedup, quality
from saldo.llm import token_counts as tokens
from saldo.llm import url_filter, whitening

ACCEPT_QUALITY = 0.7

# (verdict, host, start of the path); the longest that fits a page decides.
SITE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A quarter of all identifiers, which models never learn from, so that they can be judged there."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, and in which pass, so that small sources weigh more."""
    docs = table(spark, folder, "documents")
    return mixing.mixed(docs).select("doc_id", "source", "block", "place")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other figures."""
    found = decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"), ~held_out())
    return quality.quality_scores(docs, model, ACCEPT_QUALITY).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    found = language.languages(docs, language.learn_profiles(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents and number of similar ones for every document."""
    return near_dedup.similar_documents(table(spark, folder, "documents"))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.without_boilerplate(docs, "source", dropped="n_dropped")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licences.licence_labels(table(spark, folder, "documents"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one letter for letter, and which copy stays."""
    return copies.exact_duplicates(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in tokens of a public vocabulary, for context-length budgets."""
    return tokens.token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch or drop, judged by their url alone: site rules first, then hosts that name spam or adult content."""
    rules = url_filter.site_rules(SITE_RULES) + url_filter.unwanted_hosts()
    return url_filter.judged(table(spark, folder, "pages"), rules)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as uncorrelated components of unit variance, so that distances weigh all directions alike."""
    return whitening.whitened_components(table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word groups that belong together in each language, for tokenizers, glossaries and search."""
    return collocations.collocations(table(spark, folder, "documents"))
