"""Streaming turnover with a lateness bound.

A day closes once postings dated more than ``delay_days`` after it have arrived.
Its turnover is then written once, from everything that arrived for it in time.
Postings that arrive for a closed day are set aside in a table of their own.
What a micro-batch writes is kept by its number, so a replayed one rewrites its
own slices and the outcome does not change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.operators.turnover import posting_legs
from saldo.plans.marts import Marts
from saldo.streaming.landing import Landing
from saldo.streaming.turnover import posting_stream

PROGRESS = "stream_progress"
NONE_CLOSED = dt.date(1900, 1, 1)  # before any posting


class WatermarkedSink:
    def __init__(self, marts: Marts, delay_days: int):
        self.m, self.wh = marts, marts.wh
        self.delay = dt.timedelta(days=delay_days)
        self.landing, self.late = Landing(self.wh), Landing(self.wh, "stream_late_postings")
        self.wh.create_table("ds", PROGRESS, T.StructType([
            T.StructField("max_day", T.DateType()), T.StructField("batch_id", T.LongType())]), ("batch_id",))

    def closed_before(self, batch_id: int | None = None) -> dt.date:
        """Days before this one were closed when micro-batch ``batch_id`` began, or are closed now."""
        seen = self.wh.read("ds", PROGRESS)
        if batch_id is not None:
            seen = seen.where(F.col("batch_id") < batch_id)
        latest = seen.agg(F.max("max_day")).first()[0]
        return latest - self.delay if latest else NONE_CLOSED

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        closed = self.closed_before(batch_id)
        in_time = F.col("oper_date") >= F.lit(closed)
        days = self.landing.land(batch.where(in_time), batch_id)
        self.late.land(batch.where(~in_time), batch_id)
        if days:
            progress = self.wh.spark.createDataFrame([(days[-1], batch_id)], "max_day date, batch_id long")
            self.wh.replace_slices("ds", PROGRESS, progress, [])
        landed, closing = self.landing.postings(batch_id), self.closed_before(batch_id + 1)
        ready = landed.where((F.col("oper_date") >= F.lit(closed)) & (F.col("oper_date") < F.lit(closing)))
        ready_days = sorted(r.oper_date for r in ready.select("oper_date").distinct().collect())
        if ready_days:
            self.m.refill_turnover(ready_days, landed, f"batch {batch_id}")

    def outcome(self) -> DataFrame:
        """Turnover of closed days per account, beside the amounts that came too late to be part of it."""
        late = (posting_legs(self.late.postings()).groupBy(F.col("oper_date").alias("on_date"), "account_rk")
                .agg(F.count("*").alias("late_sides"), F.sum("credit").alias("late_credit"), F.sum("debit").alias("late_debit")))
        closed = self.m.turnover().select("on_date", "account_rk", "credit_amount", "debet_amount")
        return closed.join(late, ["on_date", "account_rk"], "full").withColumn("late_sides", F.coalesce("late_sides", F.lit(0)))


def run_watermarked_stream(marts: Marts, folder: str, checkpoint: str, delay_days: int = 3,
                           files_per_batch: int | None = None) -> WatermarkedSink:
    sink = WatermarkedSink(marts, delay_days)
    query = (posting_stream(marts.wh.spark, folder, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(sink)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink
