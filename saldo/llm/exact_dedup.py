"""Exact deduplication by a distributed sort of the texts themselves.

Rows are dealt to partitions by sampled splitters over (leading bytes, digest,
identifier) and sorted within each partition by Spark's external sort, so equal
texts stand side by side. One pass compares each text in full with its
neighbour and closes a run where they differ. Splitters are short, whatever the
length of the texts, and because they include the identifier, a text with very
many copies is spread over as many partitions as its rows need. The runs of
such a text touch the edges of their partitions; they are put together by
grouping at most two runs per partition on the whole text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import shared_dir

# Bytes of text that order the partitions; longer common beginnings fall to the digest.
LEADING_CHARACTERS = 32

_RUNS = ("doc_id long, run long, run_keep long, run_size long, nth long, at_edge boolean, "
         "edge_text string, text_sha256 string")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition.

    Each batch is emitted up to its last run, which may go on in the next one;
    only the identifiers of that open run are carried over.
    """
    base = TaskContext.get().partitionId() << 33
    open_rows, open_text, seen = None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows = batch.column("text"), batch.select(["doc_id", "text_sha256"])
        starts = np.concatenate([[True], pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)])
        if open_rows is not None:
            starts[0] = texts[0].as_py() != open_text
            starts = np.concatenate([[True], np.zeros(open_rows.num_rows - 1, bool), starts])
            rows = pa.Table.from_batches([open_rows, rows]).combine_chunks().to_batches()[0]
        cut = int(np.flatnonzero(starts)[-1])
        if cut:
            yield _numbered(rows.slice(0, cut), starts[:cut], base, seen, open_text if seen == 0 and open_rows is not None else texts[0].as_py())
            seen += int(starts[:cut].sum())
        open_rows, open_text = rows.slice(cut), texts[-1].as_py()
    if open_rows is not None:
        starts = np.zeros(open_rows.num_rows, bool)
        starts[0] = True
        yield _numbered(open_rows, starts, base, seen, open_text, last=True)


def _numbered(rows: pa.RecordBatch, starts: np.ndarray, base: int, seen: int, text: str, last: bool = False) -> pa.RecordBatch:
    """Rows with their run; ``text`` is that of the partition's first or last run, the only ones marked as edges."""
    heads = np.flatnonzero(starts)
    run = np.cumsum(starts) - 1
    edge = np.full(rows.num_rows, last) | (run + seen == 0)
    return pa.record_batch(
        [rows.column(0), pa.array(base + seen + run), rows.column(0).take(pa.array(heads[run])),
         pa.array(np.diff(np.append(heads, rows.num_rows))[run]), pa.array(np.arange(rows.num_rows) - heads[run]), pa.array(edge),
         pa.array([text if edge[0] else None, *[None] * (rows.num_rows - 1)], pa.string()), rows.column(1)],
        names=["doc_id", "run", "run_keep", "run_size", "nth", "at_edge", "edge_text", "text_sha256"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts of ``docs`` (doc_id, text); the largest doc_id of each group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256. A null text counts as the empty text. A null doc_id ranks below
    all others, so such a row stays only in a group without identifiers. Of rows
    that repeat the largest doc_id of their group, exactly one is kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    leading = F.substring("text", 1, LEADING_CHARACTERS)
    newest = F.col("doc_id").desc_nulls_last()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (rows.repartitionByRange(parts, leading.asc(), F.col("text_sha256").asc(), newest)
               .sortWithinPartitions(leading.asc(), F.col("text_sha256").asc(), F.col("text").asc(), newest))
    # The runs are read twice below: once for the edges, once for the result.
    path = f"{shared_dir(spark)}/exact-duplicates-{uuid.uuid4().hex}"
    ordered.mapInArrow(_runs, _RUNS).write.parquet(path)
    runs = spark.read.schema(_RUNS).parquet(path)

    edges = runs.where("at_edge and nth = 0")
    whole = edges.groupBy("edge_text").agg(
        F.max("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"),
        F.max(F.struct(F.col("run_keep").isNotNull(), F.col("run_keep"), -F.col("run"))).alias("top"),
        F.collect_list("run").alias("members"))
    merged = whole.where(F.size("members") > 1).select(
        F.explode("members").alias("run"), "all_keep", "all_size", (-F.col("top")["col3"]).alias("keep_run"))
    return runs.join(merged, "run", "left").select(
        "doc_id", F.coalesce("all_keep", "run_keep").alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        ((F.col("nth") == 0) & (F.coalesce("keep_run", "run") == F.col("run"))).alias("kept"), "text_sha256")
