"""Benchmark questions in a corpus, found even when their numbers, names or units were changed.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of five template words of the corpus are hash-joined with
those of the benchmark. Every capitalised word of a document may be a name, also
one that opens a sentence; items are therefore searched in each way in which a
document may capitalise them.

A passage that holds enough of an item's windows is a leak if its slots are
consistent: a value in the item must stand for one value throughout the passage.
That tells a question asked again with other figures from prose that merely has
figures in the same places. Each passage is judged by itself, so a document may
hold an item several times with different figures.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.staging import unused
from saldo.session import staged

WIDTH = 5  # words in a window
CONTAINMENT = 0.8  # share of an item's windows that makes a leak
CONSISTENT = 0.8  # share of slots that must agree with the commonest reading of their value

# Units of measure that may follow a number.
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|hours|days|years|miles|feet|inches|pounds|dollars|euros|usd|eur"

NAME, UNIT, NUMBER = "¤", "§", "0"


def _marked(text: Column) -> Column:
    """Lower-cased words, one blank apart; a name or a unit keeps its value behind a mark."""
    names = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{Ll})", NAME)
    units = F.regexp_replace(names, rf"(?<=\p{{N}} )(?=(?:{UNITS})\b)", UNIT)
    return F.trim(F.regexp_replace(F.lower(units), rf"(?:[^\p{{L}}\p{{M}}\p{{N}}.,{NAME}{UNIT}]|[.,](?!\p{{N}})|(?<!\p{{N}})[.,])+", " "))


def _template(marked: Column) -> Column:
    """The same words with placeholders in place of values."""
    plain = F.regexp_replace(marked, rf"([{NAME}{UNIT}])[^ ]+", "$1")
    return F.regexp_replace(plain, r"(?<![^ ])\p{N}[^ ]*", NUMBER)


def _starts(words: str) -> Column:
    return F.when(F.size(words) >= WIDTH, F.sequence(F.lit(1), F.size(words) - WIDTH + 1)).otherwise(F.array().cast("array<int>"))


def _is_figure(value: Column) -> Column:
    return (value.substr(1, 1) == UNIT) | value.rlike(r"^\p{N}")


def _is_name(value: Column) -> Column:
    return value.substr(1, 1) == NAME


def _windows(docs: DataFrame, slots: bool = False) -> DataFrame:
    """doc_id, text_key and one row per window: its hash and, if asked for, its place and slot values in order."""
    keys = ["doc_id", "text_key"]
    rows = docs.select(*keys, _marked(F.coalesce("text", F.lit(""))).alias("marked"))
    rows = rows.select(*keys, F.split(_template(F.col("marked")), " ").alias("words"), *([F.split("marked", " ").alias("values")] if slots else []))
    window = lambda at: F.xxhash64(F.slice("words", at, WIDTH))
    if not slots:
        return rows.select(*keys, F.explode(F.transform(_starts("words"), window)).alias("window"))
    values = lambda at: F.filter(F.slice("values", at, WIDTH), lambda v: _is_figure(v) | _is_name(v))
    found = F.transform(_starts("words"), lambda at: F.struct(window(at).alias("window"), at.alias("place"), values(at).alias("slots")))
    return rows.select(*keys, F.explode(found).alias("w")).select(*keys, "w.*")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, part, at, words, window and asked: every window of an item in each likely capitalisation.

    ``part`` stands for the window as the item has it, ``at`` is its place and
    ``asked`` has its slot values in order. Any of the item's capitalised words
    may be in lower case, and one other word may be capitalised.
    """
    rows = benchmark.select("item_id", F.split(_marked(F.coalesce("text", F.lit(""))), " ").alias("values"))
    rows = rows.select("item_id", F.size("values").alias("words"), F.explode(F.transform(
        _starts("values"), lambda at: F.struct(at.alias("at"), F.slice("values", at, WIDTH).alias("values")))).alias("w")).select("item_id", "words", "w.*")
    choices = F.array(*[F.array(*map(F.lit, c)) for c in product((False, True), repeat=WIDTH)])
    capital = lambda i: F.get("capitals", i)
    added = F.filter("values", lambda v, i: capital(i) & ~_is_name(v))
    figure = lambda v: F.when(v.substr(1, 1) == UNIT, UNIT).otherwise(NUMBER)
    word = lambda v, i: F.when(_is_figure(v), figure(v)).when(capital(i), NAME).otherwise(F.ltrim(v, F.lit(NAME)))
    natural = F.transform("values", lambda v: F.when(_is_figure(v), figure(v)).when(_is_name(v), NAME).otherwise(v))
    return (rows.withColumn("capitals", F.explode(choices))
            .where((F.size(added) <= 1) & ~F.exists(added, _is_figure))
            .select("item_id", "at", "words", F.xxhash64(natural).alias("part"), F.xxhash64(F.transform("values", word)).alias("window"),
                    F.filter("values", lambda v, i: _is_figure(v) | capital(i)).alias("asked")).distinct())


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text): doc_id, text_key, item_id and containment.

    ``benchmark`` has item_id and text; items shorter than a window are too short
    to be told from chance and are not searched. text_key is the hash of the
    document's text, so rows that repeat a doc_id with another text are told
    apart; rows repeated in full give one result. Null texts hold nothing.
    """
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    items = staged(_item_windows(benchmark), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("part").alias("windows"))
    parts = F.broadcast(items.select("item_id", "part", "window").distinct())  # its size follows the benchmark, not the corpus
    found = (_windows(docs).join(parts, "window")
             .groupBy("doc_id", "text_key", "item_id").agg(F.count_distinct("part").alias("n"))
             .join(sizes, "item_id").where(F.col("n") >= CONTAINMENT * F.col("windows"))
             .select("doc_id", "text_key", "item_id", "windows", (F.col("n") / F.col("windows")).alias("containment")))
    found = staged(found, "benchmark-candidates")

    texts = docs.join(found.select("doc_id", "text_key").distinct().withColumnsRenamed({"doc_id": "id", "text_key": "key"}),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
    # A passage is where windows lie at one distance from their places in the item, or at about one if words were
    # put in or left out. The whole text counts as a passage too, for items that are spread over it.
    apart, length = F.col("place") - F.col("at"), F.col("words")
    passages = F.array(*[F.struct(F.lit(kind).alias("kind"), where.cast("long").alias("where")) for kind, where in enumerate(
        [apart, F.floor(apart / length), F.floor(apart / length + 0.5), F.lit(0)])])
    keys = ["doc_id", "text_key", "item_id", "passage"]
    pairs = (_windows(texts, slots=True).join(F.broadcast(items), "window")
             .select("doc_id", "text_key", "item_id", "part", F.explode(passages).alias("passage"), F.arrays_zip("asked", "slots").alias("slots")))
    held = pairs.groupBy(keys).agg(F.count_distinct("part").alias("n"))
    agree = (pairs.select(*keys, F.explode("slots").alias("slot")).groupBy(*keys, "slot").count()
             .groupBy(*keys, "slot.asked").agg(F.max("count").alias("agree"), F.sum("count").alias("all"))
             .groupBy(keys).agg((F.sum("agree") / F.sum("all")).alias("agreement")))
    whole = held.join(sizes.withColumnRenamed("item_id", "item"), F.col("item_id").eqNullSafe(F.col("item"))).where(F.col("n") >= CONTAINMENT * F.col("windows"))
    whole, agree = whole.alias("whole"), agree.alias("agree")
    consistent = (whole.join(agree, reduce(lambda x, y: x & y, [F.col(f"whole.{c}").eqNullSafe(F.col(f"agree.{c}")) for c in keys]), "left")
                  .where(F.coalesce("agreement", F.lit(1.0)) >= CONSISTENT)
                  .select(F.col("whole.doc_id").alias("id"), F.col("whole.text_key").alias("key"), F.col("whole.item_id").alias("item")))
    is_same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")) & F.col("item_id").eqNullSafe(F.col("item"))
    return found.join(consistent, is_same, "left_semi").select("doc_id", "text_key", "item_id", "containment")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    doc, key = unused(docs, "leak_id"), unused(docs, "leak_key")
    found = staged(leaks(docs, benchmark).select("doc_id", "text_key").distinct(), "leaks").toDF(doc, key)
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col(doc)) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col(key)), "left_anti")
