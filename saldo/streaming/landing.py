"""Postings of a stream, kept by posting day and micro-batch.

A micro-batch that is replayed after a failure writes the same slices again, so
nothing is lost or counted twice, and reading a few days touches only theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.plans.warehouse import Warehouse
from saldo.schemas import FT_POSTING_F


class Landing:
    def __init__(self, wh: Warehouse, name: str = "stream_postings"):
        self.wh, self.name = wh, name
        schema = T.StructType([*FT_POSTING_F.schema.fields, T.StructField("batch_id", T.LongType())])
        wh.create_table("ds", name, schema, ("oper_date", "batch_id"))

    def land(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Keep the postings of a micro-batch; returns the days that they belong to."""
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        return sorted(dt.date.fromisoformat(day) for day, _ in self.wh.replace_slices("ds", self.name, rows, []))

    def postings(self, batch_id: int | None = None) -> DataFrame:
        """Everything landed, up to and including ``batch_id`` if given."""
        rows = self.wh.read("ds", self.name)
        return rows if batch_id is None else rows.where(F.col("batch_id") <= batch_id)
