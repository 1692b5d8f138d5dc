"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised. Exponent 1 keeps the natural mix, 0 gives every source the same
weight. The exponent is bisected to the flattest mix that keeps a limit on how
often a source is repeated, or to a target entropy.

The weights are realised as blocks. A block is one pass over a source in a
random order of its own. A source's token budget pays for a number of whole
blocks and a part of the last one, which is cut where the budget ends. The budget
is the least that reads the largest source once, so no document is left out.

Running totals are formed over buckets of documents first, so that only the
bucket in which a budget ends is ordered, never a whole source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.staging import unused
from saldo.session import staged

MAX_REPEATS = 4.0
BUCKETS = 4096
_GRID = 16  # exponents tried in one pass, worth four bisections


@dataclass
class Mix:
    """The exponent, its largest repetition of a source, and the entropy of its weights in nats."""

    exponent: float
    repeats: float
    entropy: float


def token_count(text: Column) -> Column:
    """Words of a text; null and blank texts have none."""
    clean = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(clean == "", 0).otherwise(F.length(clean) - F.length(F.translate(clean, " ", "")) + 1).cast("long")


def _measure(totals: DataFrame, exponents: list[float]) -> list[Mix]:
    """What each exponent gives, in one aggregation over the sources' log shares."""
    share = F.col("log_share")
    sums = [x for i, a in enumerate(exponents)
            for x in (F.sum(F.exp(share * a)).alias(f"z{i}"), F.sum(F.exp(share * a) * share).alias(f"s{i}"))]
    row = totals.agg(F.min(share).alias("least"), F.max(share).alias("most"), *sums).first()
    return [Mix(a, math.exp((1 - a) * (row["most"] - row["least"])), math.log(row[f"z{i}"]) - a * row[f"s{i}"] / row[f"z{i}"])
            for i, a in enumerate(exponents)]


def find_exponent(totals: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None) -> Mix:
    """The least exponent from 0 to 1 whose repetition and entropy do not exceed the given limits."""
    low, high = 0.0, 1.0
    for _ in range(8):
        tried = _measure(totals, [low + (high - low) * i / _GRID for i in range(_GRID + 1)])
        good = [i for i, m in enumerate(tried) if (max_repeats is None or m.repeats <= max_repeats * (1 + 1e-9))
                and (target_entropy is None or m.entropy <= target_entropy + 1e-9)]
        first = good[0] if good else _GRID
        if first == 0:
            return tried[0]
        low, high = tried[first - 1].exponent, tried[first].exponent
    return tried[first]


def mixed(docs: DataFrame, source: str = "source", max_repeats: float | None = MAX_REPEATS,
          target_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source) repeated to the target weights.

    Every row comes at least once, with all its columns and two new ones: block,
    the pass over its source that the copy belongs to (from 0), and place, a
    random number by which the block is ordered. Rows without a source form one.
    Texts without words cost nothing and come in every pass that is made in
    full; a source of only such texts is read once. Rows repeated in full share
    their places. A column named block or place already there keeps its name,
    and the new one gets an underscore.
    """
    spark = docs.sparkSession
    name, tokens, bucket = F.coalesce(F.col(f"`{source}`"), F.lit("")), token_count(F.col("text")), unused(docs, "bucket")
    order = lambda block: F.xxhash64(F.lit(seed), block, F.col("doc_id"), F.col("text"))
    cut = F.pmod(order(F.lit(-1)), F.lit(BUCKETS))  # the order of the block that is cut
    sizes = staged(docs.select(name.alias("site"), cut.alias("bucket"), tokens.alias("n")).groupBy("site", "bucket").agg(F.sum("n").alias("n")), "mix-sizes")
    totals = sizes.groupBy("site").agg(F.sum("n").alias("total"))
    everything = totals.agg(F.sum("total"), F.max("total")).first()
    if not everything[1]:
        plan = totals.select("site", F.lit(1).alias("whole"), F.lit(-1).cast("long").alias("last"), F.lit(0.0).alias("rest"))
    else:
        weighed = totals.where("total > 0").withColumn("log_share", F.log(F.col("total") / F.lit(float(everything[0]))))
        exponent = find_exponent(weighed, max_repeats, target_entropy).exponent
        passes = F.when(F.col("total") > 0, F.pow(F.lit(float(everything[1])) / F.col("total"), F.lit(1 - exponent))).otherwise(1.0)
        budget = totals.withColumn("passes", passes + 1e-9).select(
            "site", F.floor("passes").cast("int").alias("whole"), ((F.col("passes") - F.floor("passes")) * F.col("total")).alias("part"))
        before = F.coalesce(F.sum("n").over(Window.partitionBy("site").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ends = (sizes.withColumn("before", before).join(budget, "site").where("before <= part")
                .groupBy("site", "whole").agg(F.max(F.struct("bucket", (F.col("part") - F.col("before")).alias("rest"))).alias("end")))
        plan = ends.select("site", "whole", F.col("end.bucket").alias("last"), F.col("end.rest").alias("rest"))
    plan_names = {c: unused(docs, f"mix_{c}") for c in ("site", "whole", "last", "rest")}
    plan = staged(plan, "mix-plan").withColumnsRenamed(plan_names)
    site, whole, last, rest = (F.col(c) for c in plan_names.values())
    rows = docs.join(plan, name == site).withColumn(bucket, cut)

    block, place = unused(docs, "block"), unused(docs, "place")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    copies = whole + F.when(F.col(bucket) < last, 1).otherwise(0)
    full = rows.select(*columns, F.explode(F.sequence(F.lit(0), copies - 1)).alias(block))
    running = F.sum(tokens).over(Window.partitionBy(site).orderBy(order(F.lit(-1)), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    partly = (rows.where(F.col(bucket) == last).withColumn(bucket, running).where(F.col(bucket) <= rest)
              .select(*columns, whole.alias(block)))
    return full.unionByName(partly).withColumn(place, order(F.col(block)))
