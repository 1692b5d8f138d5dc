"""Licence notices in texts: exact phrases, and a set-similarity join with notice templates.

The join compares the words of every passage with those of the templates and
finds every pair in which the passage holds at least ``CONTAINMENT`` of the
template's words. Passages run across line breaks, start at any template word and
are ``REACH`` times as long as the template. Template words are ordered by how
many documents hold them, rarest first. A text that misses all words of a
template's short rare prefix cannot reach the threshold, so only texts that hold
a prefix word are joined. Passages are formed only in texts that hold enough of the
template's words at all, and only where enough of them stand close together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8
REACH = 2.5  # a notice may have other words among those of its template

# Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of common licence notices, and the label of each.
TEMPLATES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("all rights reserved", "all-rights-reserved"),
]


def normal(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, one blank apart."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def word_list(clean: Column) -> Column:
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, " "))


def _places(phrase: str) -> Column:
    """Word positions at which a phrase starts; only texts that contain it are searched word by word."""
    parts = phrase.split()
    here = lambda at: reduce(lambda a, b: a & b, [F.get("words", at + i) == F.lit(w) for i, w in enumerate(parts)])
    found = F.filter(F.transform("words", lambda _, at: at), here)
    return F.when(F.concat(F.lit(" "), "clean", F.lit(" ")).contains(f" {phrase} "), found).otherwise(F.array().cast("array<int>"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _template_index(docs: DataFrame, templates: list[tuple[str, str]]) -> list[tuple]:
    """One row per prefix word: word, words needed, length of a passage, the template's words and label."""
    vocabulary = sorted({w for text, _ in templates for w in text.split()})
    words = word_list(normal(F.coalesce(F.col("text"), F.lit(""))))
    held = docs.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary)))).alias("word"))
    common = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    rows = []
    for text, label in templates:
        ordered = sorted(set(text.split()), key=lambda w: (common.get(w, 0), w))
        needed = math.ceil(CONTAINMENT * len(ordered) - 1e-9)
        rows += [(w, needed, math.ceil(REACH * len(text.split())), ordered, label) for w in ordered[: len(ordered) - needed + 1]]
    return rows


def notice_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every (passage, template) pair at or above the containment threshold.

    Returns doc_id, text_key (hash of the text), label, containment and places: where the template's words stand.
    """
    index = _template_index(docs, templates)
    array = lambda words: F.array(*map(F.lit, sorted(words)))
    prefix, vocabulary = array({r[0] for r in index}), array({w for r in index for w in r[3]})
    table = docs.sparkSession.createDataFrame(index, "word string, needed int, length int, template array<string>, label string")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = (docs.select("doc_id", F.xxhash64(text).alias("text_key"), word_list(normal(text)).alias("words"))
             .withColumn("held", F.array_intersect(vocabulary, "words"))
             .withColumn("hits", F.array_intersect(prefix, "held")).where(F.size("hits") > 0))
    shared = F.array_intersect("template", "held")
    pairs = (texts.select("*", F.explode("hits").alias("word"))
             .join(F.broadcast(table), "word")  # as long as the list of templates, whatever the texts
             # Of several prefix words of one pair, only the first one counts.
             .where((F.size(shared) >= F.col("needed")) & (F.get(shared, F.lit(0)) == F.col("word"))))
    starts = F.filter(F.transform("words", lambda w, at: F.when(F.array_contains("template", w), at)), lambda at: at.isNotNull())
    # A passage can only reach the threshold if as many template words as needed stand within its length.
    dense = F.filter("starts", lambda at, i: F.get("starts", i + F.col("needed") - 1) - at < F.col("length"))
    passages = pairs.select("*", starts.alias("starts")).select("*", F.explode(dense).alias("start")).withColumn("passage", F.slice("words", F.col("start") + 1, F.col("length")))
    places = F.filter(F.transform("template", lambda w: F.array_position("passage", w)), lambda at: at > 0)
    return (passages.withColumn("places", F.transform(places, lambda at: at + F.col("start"))).where(F.size("places") >= F.col("needed"))
            .select("doc_id", "text_key", "label", (F.size("places") / F.size("template")).alias("containment"), "places"))


def licence_labels(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences named in each text of ``docs`` (doc_id, text), one row per input row.

    n_words and n_base count the words and the places of ``PHRASES``; first_word
    and last_word are the smallest and the largest start of those places, or null.
    base_labels come from the phrases, labels also from the templates; both are
    sorted and joined by commas, empty if there are none. score is 1 for a phrase
    and otherwise the best containment, 0 without any. A null text counts as
    empty; repeated rows each get their result. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(F.col("doc_id"), F.xxhash64(text).alias("text_key"), normal(text).alias("clean"))
             .withColumn("words", word_list(F.col("clean")))
             .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                     *[_places(p).alias(f"at_{i}") for i, p in enumerate(PHRASES)]))
    ats = [f"at_{i}" for i in range(len(PHRASES))]
    every = F.concat(*ats)
    found = found.select(
        "doc_id", "text_key", "n_words", F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.size(a) > 0, F.lit(x)) for a, x in zip(ats, PHRASES.values(), strict=True)])).alias("named"))
    # Notices of related licences share most words; one that mostly consists of the words of a better match is no notice of its own.
    matches = (notice_matches(docs, templates).groupBy(F.col("doc_id").alias("notice_id"), F.col("text_key").alias("notice_key"))
               .agg(F.collect_set(F.struct("label", "containment", "places")).alias("matches")))
    better = lambda a, b: (b["containment"] > a["containment"]) & (2 * F.size(F.array_intersect(a["places"], b["places"])) > F.size(a["places"]))
    own = F.filter("matches", lambda a: ~F.exists("matches", lambda b: better(a, b)))
    notices = matches.select("notice_id", "notice_key", F.transform(own, lambda m: m["label"]).alias("noticed"),
                             F.array_max(F.transform("matches", lambda m: m["containment"])).alias("containment"))
    same = F.col("doc_id").eqNullSafe(F.col("notice_id")) & (F.col("text_key") == F.col("notice_key"))
    labels = F.concat("named", F.coalesce("noticed", F.array().cast("array<string>")))
    return found.join(notices, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", _joined(F.col("named")).alias("base_labels"),
        _joined(labels).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
