"""Streaming turnover and balances.

Postings arrive as files in a folder. Every micro-batch is landed by posting day;
the turnover of the days it belongs to is then computed anew from all that has
landed for them, and replaces their slices of the mart. Nothing is added to an
old result, so a replayed micro-batch ends in the same mart, and no state grows
with the number of accounts.

If balances are wanted, those of the whole range are kept up to date: after each
micro-batch they are refilled from the first day that is behind its turnover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saldo.plans.marts import Marts
from saldo.schemas import FT_POSTING_F
from saldo.streaming.landing import Landing


def posting_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FT_POSTING_F.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class TurnoverSink:
    """Keeps the turnover mart, and balances of ``balance_range`` if given, equal to what has arrived."""

    def __init__(self, marts: Marts, balance_range: tuple[dt.date, dt.date] | None = None):
        self.m = marts
        self.balance_range = balance_range
        self.landing = Landing(marts.wh)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = self.landing.land(batch, batch_id)
        postings, subject = self.landing.postings(batch_id), f"batch {batch_id}"
        if days:
            self.m.refill_turnover(days, postings, subject)
        self.catch_up()

    def catch_up(self) -> None:
        if self.balance_range:
            self.m.catch_up_balances(*self.balance_range)


def run_turnover_stream(marts: Marts, folder: str, checkpoint: str, files_per_batch: int | None = None,
                        balance_range: tuple[dt.date, dt.date] | None = None) -> TurnoverSink:
    """Process every file now in ``folder`` (resuming from ``checkpoint``), then stop."""
    sink = TurnoverSink(marts, balance_range)
    query = (posting_stream(marts.wh.spark, folder, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(sink)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sink.catch_up()  # balances exist even if no posting has arrived
    return sink
