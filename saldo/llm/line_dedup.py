"""Removal of boilerplate lines, judged within each site.

For every site, the share of its pages that contain a line is the number of such
pages over the number of the site's pages. Lines whose share exceeds a ratio are
menus, notices and banners of the site, and go from all of its pages. Similar
pages count once, so a page that was copied often, with or without small edits,
does not turn its own prose into boilerplate.

Only hashes of lines are shuffled, and one site never meets in one task: counts
are formed per (site, line), with partial counts first. A page has few distinct
lines, so at a ratio r a site has at most lines per page / r boilerplate lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.near_dedup import grouped_texts, text_key
from saldo.llm.staging import unused
from saldo.session import staged

RATIO = 0.01  # a large site has many templates, each on a few hundredths of its pages
CHANCE_PAGES = 3  # pages that may share a line by chance; they don't count towards the ratio, which matters on small sites


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, site: str, ratio: float = RATIO) -> DataFrame:
    """One row per site that has boilerplate: site and the hashes of its boilerplate lines."""
    lines = F.array_distinct(F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"), _key))
    pages = (docs.select(F.coalesce(F.col(site), F.lit("")).alias("site"), text_key(F.col("text")).alias("text_key"), lines.alias("lines"))
             .groupBy("site", "text_key").agg(F.any_value("lines").alias("lines")))
    alike = grouped_texts(docs).groupBy("text_key").agg(F.min("label").alias("page"))
    pages = staged(pages.join(alike, "text_key").select("site", "page", "lines"), "page-lines")
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    counts = pages.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("n"))
    common = counts.where((F.col("n") > CHANCE_PAGES) & (F.col("line") != _key(F.lit(""))))
    return (common.join(totals, "site").where(F.col("n") - CHANCE_PAGES > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def without_boilerplate(docs: DataFrame, site: str, ratio: float = RATIO, dropped: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each row's ``site`` taken out of ``text``.

    Every row stays, with all its columns; a text of nothing but boilerplate
    becomes empty, and null stays null. Lines are compared without surrounding
    blanks; empty lines stay. Rows without a site form a site of their own.
    ``dropped`` names a column to add with the number of lines taken out.
    """
    lines, name = unused(docs, "boilerplate_lines"), unused(docs, "boilerplate_site")
    known = staged(boilerplate(docs, site, ratio), "boilerplate").select(F.col("site").alias(name), F.col("lines").alias(lines))
    joined = docs.join(known, F.coalesce(docs[site], F.lit("")) == F.col(name), "left")
    every = F.split("text", "\n")
    kept = F.filter(every, lambda line: ~F.array_contains(F.col(lines), _key(line)))
    changed = F.col(lines).isNotNull() & F.col("text").isNotNull()
    columns = [F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if dropped:
        columns.append(F.when(changed, F.size(every) - F.size(kept)).otherwise(0).alias(dropped))
    return joined.select(columns)
