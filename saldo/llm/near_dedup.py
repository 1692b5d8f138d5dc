"""Similarity join of documents on their five-word shingles.

Documents with the same words in the same order are one class from the start.
Every class gets MinHash values, combined into bands; classes that share a band
may be similar. The number of bands follows from the recall wanted at the
threshold. Pairs are then verified on their full shingle sets.

A band may be shared by very many similar documents, so pairs are never listed.
Classes that are linked by bands, directly or not, form a neighbourhood, which is
dealt to blocks of bounded size. Blocks that share a band meet in one group, where
all similarities come from one product of incidence matrices; only the number of
links of each class and a spanning set of links leave it. Where the groups alone are
wanted, classes that are already in one group are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.staging import flag_listed, unused, without_listed
from saldo.llm.textbytes import INVERSE, PRIME, mix, powers, shingles, slices, words
from saldo.operators.graph import components
from saldo.session import staged

WIDTH = 5
THRESHOLD = 0.8
RECALL = 0.999  # chance that a pair at the threshold shares a band
BAND_ROWS = 5
BLOCK = 512  # classes in a block, about
BLOCK_WORDS = 1 << 21  # words in a block, about; a longer text has a block of its own
_COLUMNS = 4096  # shingles in one part of a matrix product


def band_count(threshold: float = THRESHOLD, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at the threshold shares at least one with the given chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, row, text_key, a hash of the words in order, their number, and the band hashes; a text without words has no bands."""
    bands = band_count()
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch.column("text")):
            found = words(part)
            n = len(found.hashes)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * powers(PRIME, n), dtype=np.uint64)])
            lo, hi = found.bounds[:-1], found.bounds[1:]
            keys = mix((total[hi] - total[lo]) * powers(INVERSE, n + 1)[lo] + (hi - lo).astype(np.uint64))
            grams, bounds = shingles(found, WIDTH)
            full = np.flatnonzero(np.diff(bounds))
            made = np.zeros((len(full), bands), np.uint64)
            if len(full):
                for i, factor in enumerate(factors):
                    low = np.minimum.reduceat(grams * factor, bounds[:-1][full])
                    made[:, i // BAND_ROWS] = mix(made[:, i // BAND_ROWS] + low + np.uint64(i))
            sizes = np.zeros(part.rows + 1, np.int32)
            sizes[full + 1] = bands
            yield pa.record_batch([*[batch.column(c).slice(part.first, part.rows) for c in ("doc_id", "row", "text_key")], pa.array(keys.view(np.int64)), pa.array((hi - lo).astype(np.int64)),
                                   pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(made.reshape(-1).view(np.int64)))],
                                  names=["doc_id", "row", "text_key", "key", "size", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            grams, bounds = shingles(words(part), WIDTH)
            sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.record_batch([batch.column("key").slice(part.first, part.rows),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))],
                                  names=["key", "grams"])


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    owner, which = owner[shared], (np.cumsum(counts > 1) - 1)[which[shared]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(which[-1]) + 1 if len(which) else 0, _COLUMNS):
        a, b = np.searchsorted(which, [first, first + _COLUMNS])
        matrix = np.zeros((len(sets), int(which[b - 1]) - first + 1), np.float32)
        matrix[owner[a:b], which[a:b] - first] = 1
        common += matrix @ matrix.T
    return common * (1 + THRESHOLD) >= THRESHOLD * (sizes[:, None] + sizes) - 1e-3


def _verify(table: pa.Table) -> pa.Table:
    """Links of every class within its cells: key, number of linked documents, and the smallest key reached."""
    cells = table.column("cell").to_numpy()
    order = np.argsort(cells, kind="stable")
    keys, copies, side = (table.column(c).to_numpy()[order] for c in ("key", "copies", "side"))
    grams = table.column("grams").combine_chunks()
    grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
    edges = np.concatenate([[0], np.flatnonzero(np.diff(cells[order])) + 1, [len(order)]])
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        _, once = np.unique(keys[a:b], return_index=True)  # a text delivered twice counts once
        at = a + once
        if len(at) < 2:
            continue
        linked = _similar([grams[int(order[i])].values.to_numpy() for i in at])
        np.fill_diagonal(linked, False)
        if (side[at] != 0).any():  # two blocks: pairs inside one block are counted where it meets itself
            linked &= side[at][:, None] != side[at]
        root = np.arange(len(at))
        while True:
            low = np.minimum(root, np.where(linked, root, len(at)).min(axis=1))
            low = low[low]
            if (low == root).all():
                break
            root = low
        counts = linked @ copies[at]
        some = counts > 0
        out.append((keys[at][some], counts[some], keys[at][root][some]))
    columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out, strict=True) if out else [()] * 3)]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["key", "links", "root"])


def _row(doc_id: Column, text: Column) -> Column:
    """A key for a doc_id with its text: a doc_id may come with several texts, or be missing."""
    return F.xxhash64(doc_id.cast("long"), text_key(text))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class _Candidates:
    """Texts to compare, as tables that the steps of a join share."""

    docs: DataFrame  # row, text
    signed: DataFrame  # doc_id, row, text_key and the key of the row's class
    classes: DataFrame  # key, copies, size in words, and a row that holds the text
    members: DataFrame  # band, key: bands of more than one class
    near: DataFrame  # key, label: the neighbourhood of every class in a band


def _candidates(docs: DataFrame) -> _Candidates:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row(F.col("doc_id"), F.col("text")).alias("row"),
                       text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = staged(docs.mapInArrow(_signatures, "doc_id long, row long, text_key long, key long, size long, bands array<long>"), "signatures")
    classes = signed.groupBy("key").agg(F.min("row").alias("row"), F.count("*").alias("copies"), F.any_value("size").alias("size"),
                                        F.any_value("bands").alias("bands"))
    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1").select("band", "head")
    members = staged(banded.join(shared, "band"), "band-members")
    near = staged(components(members.select(F.col("key").alias("a"), F.col("head").alias("b"))), "neighbourhoods")
    return _Candidates(docs, signed, classes.drop("bands"), members.select("band", "key"), near.withColumnRenamed("node", "key"))


def _blocks() -> Column:
    """Blocks that a group of classes fills, by their number and by their words (``size``)."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_WORDS))


def _dealt(found: _Candidates, classes: DataFrame, salt: int = 0) -> DataFrame:
    """``classes`` (key, label), each in one of the blocks of its label."""
    sized = classes.join(found.classes.select("key", "size"), "key")
    return sized.join(sized.groupBy("label").agg(_blocks().alias("blocks")), "label").select(
        "key", "label", "blocks", F.pmod(F.xxhash64("key", F.lit(salt)), "blocks").alias("block"))


def _links(found: _Candidates, cells: DataFrame) -> DataFrame:
    """Compare the classes that share a cell, but for those on the same side of one: key, links and the smallest key reached."""
    cells = staged(cells, "cells")
    known = staged(found.classes.join(cells.select("key").distinct(), "key"), "candidates")
    texts = (flag_listed(found.docs, "row", known.select("row"), "candidate").where("candidate")
             .join(known.select("key", "row"), "row"))
    sets = texts.select("text", "key").mapInArrow(_shingle_sets, "key long, grams array<long>")
    joined = cells.join(known.select("key", "copies", "size"), "key")
    packs = joined.agg(F.greatest(_blocks(), F.lit(1))).first()[0]
    return staged(joined.drop("size").join(sets, "key").withColumn("pack", F.pmod(F.xxhash64("cell"), F.lit(packs)))
                  .groupBy("pack").applyInArrow(_verify, "key long, links long, root long"), "links")


def _meeting(located: DataFrame, apart: Column | None = None) -> DataFrame:
    """Cells in which the classes of ``located`` (band, key, block) meet all blocks that share a band with theirs.

    ``apart`` may name pairs of blocks, by ``mine`` and ``theirs``, that needn't meet.
    """
    sides = located.select("band", "block", *(["owner"] if apart is not None else [])).distinct()
    pairs = sides.alias("mine").join(sides.alias("theirs"), "band")
    if apart is not None:
        pairs = pairs.where(~apart)
    pairs = pairs.select("band", F.col("mine.block").alias("block"), F.col("theirs.block").alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return located.join(pairs, ["band", "block"]).select(
        "key", F.xxhash64("label", low, high).alias("cell"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side")).distinct()


def linked_texts(docs: DataFrame) -> DataFrame:
    """doc_id, row, text_key, label and n_links of every row of ``docs``; similar texts have the same label.

    Every link is counted, so the work for one group grows with the square of its
    different texts. ``grouped_texts`` gives the labels alone for less.
    """
    found = _candidates(docs)
    links = _links(found, _meeting(found.members.join(_dealt(found, found.near), "key")))
    groups = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    return (found.signed.select("doc_id", "row", "text_key", "key").join(found.classes.select("key", "copies"), "key").join(counts, "key", "left")
            .join(groups.withColumnRenamed("node", "key"), "key", "left")
            .select("doc_id", "row", "text_key", F.coalesce("label", "key").alias("label"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))


def grouped_texts(docs: DataFrame) -> DataFrame:
    """doc_id, row, text_key and label of every row of ``docs``; similar texts have the same label.

    A neighbourhood that fills one block is compared there in full. In a larger one
    each block first finds its own groups, and one class of each group goes on to the
    next level, until few are left. So a million edited copies of a text are joined by
    about as many rows. What then still shares a band across two groups is compared
    exactly; classes that are already in one group are not compared again.
    """
    found = _candidates(docs)
    dealt = staged(_dealt(found, found.near), "blocks")
    large = dealt.where("blocks > 1").select("key", "label")
    edges = _levels(found, dealt)
    if not large.isEmpty():
        unsettled = staged(_unsettled(found, large, components(edges)), "unsettled")
        if not unsettled.isEmpty():
            edges = edges.unionByName(_between_groups(found, unsettled))
    groups = components(edges).withColumnRenamed("node", "key")
    return (found.signed.select("doc_id", "row", "text_key", "key").join(groups, "key", "left")
            .select("doc_id", "row", "text_key", F.coalesce("label", "key").alias("label")))


def _levels(found: _Candidates, dealt: DataFrame) -> DataFrame:
    """Links (a, b) inside blocks, level by level; each level has at most half the classes of the one before."""
    edges, level = None, 0
    while True:
        links = _links(found, dealt.select("key", F.xxhash64("label", "block").alias("cell"), F.lit(0).alias("side")))
        links = links.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b"))
        edges = links if edges is None else edges.unionByName(links)
        before = dealt.where("blocks > 1").select("key", "label")
        after = before.join(links.select(F.col("a").alias("key")), "key", "left_anti")
        left = after.count()
        if not left or 2 * left > before.count():
            return edges
        level += 1
        dealt = staged(_dealt(found, after, level), "blocks")


def _unsettled(found: _Candidates, large: DataFrame, groups: DataFrame) -> DataFrame:
    """Classes of ``large`` neighbourhoods in the bands that reach more than one group: band, key, label and group."""
    owned = large.join(groups.select(F.col("node").alias("key"), F.col("label").alias("group")), "key", "left").withColumn("group", F.coalesce("group", "key"))
    located = found.members.join(owned, "key")
    mixed = located.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("band")
    return located.join(mixed, "band")


def _between_groups(found: _Candidates, located: DataFrame) -> DataFrame:
    """Links (a, b) between classes of ``located`` that share a band but no group yet.

    A group that fills a block has blocks of its own, which never meet each other.
    Smaller groups share blocks, each whole in one.
    """
    open_classes = located.select("key", "label", "group").distinct().join(found.classes.select("key", "size"), "key")
    fills = open_classes.groupBy("label", "group").agg(_blocks().alias("blocks"), F.count("*").alias("n"), F.sum("size").alias("size"))
    shared = fills.where("blocks = 1").groupBy("label").agg(F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("size") / BLOCK_WORDS)).alias("shared"))
    places = fills.select("label", "group", "blocks").join(shared, "label", "left")
    own = F.col("blocks") > 1
    placed = located.join(places, ["label", "group"]).select(
        "band", "key", "label", F.when(own, F.col("group")).alias("owner"),
        F.when(own, F.xxhash64("group", F.pmod(F.xxhash64("key"), "blocks"))).otherwise(F.pmod(F.xxhash64("group"), "shared")).alias("block"))
    return _links(found, _meeting(placed, F.coalesce(F.col("mine.owner") == F.col("theirs.owner"), F.lit(False)))).select(
        F.col("key").alias("a"), F.col("root").alias("b"))


def _named(labelled: DataFrame) -> DataFrame:
    return labelled.join(labelled.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Classes and links of similar texts in ``docs`` (doc_id, text): doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``THRESHOLD``; a text of one to four words has one shingle. A class
    is everything connected by links, named by its smallest doc_id. n_links
    counts the other rows that a row is linked to, copies included. Texts without
    words, null among them, are copies of one another. A row without doc_id joins
    the class of its copies. Other columns are ignored.
    """
    return _named(linked_texts(docs)).select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their class, with all their columns.

    Rows without doc_id stay, as do rows that repeat the doc_id that stays. If a
    doc_id comes with several texts, each text stays or goes by its own class.
    """
    gone = staged(_named(grouped_texts(docs)).where("doc_id <> class_id").select("row").distinct(), "near-copies")
    row = unused(docs, "near_copy_row")
    return without_listed(docs.withColumn(row, _row(docs["doc_id"], docs["text"])), row, gone).drop(row)
