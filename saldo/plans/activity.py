"""Activity over trailing periods, from one stored summary a day.

A day's summary is a few kilobytes whatever its postings: a sketch of the accounts
on either side and one of the debit amounts. Summaries can be merged, so any period is
answered from them without reading postings again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import day_series, lit_date
from saldo.operators.sketches import account_sides
from saldo.plans.marts import YEAR_END, YEAR_START
from saldo.plans.warehouse import Warehouse
from saldo.sources.tables import Detail

SUMMARIES = "posting_day_summary"
SCHEMA = T.StructType([T.StructField("on_date", T.DateType()), T.StructField("accounts", T.BinaryType()), T.StructField("amounts", T.BinaryType())])
ACCOUNT_ENTRIES = 12  # log2 of the entries in an account sketch: 1.6 % standard error
AMOUNT_ITEMS = 1200  # size of an amount sketch: ranks are within 0.3 %


def day_summaries(postings: DataFrame) -> DataFrame:
    """One row per posting day: mergeable sketches of its accounts and its debit amounts."""
    accounts = account_sides(postings).groupBy("oper_date").agg(F.theta_sketch_agg("account_rk", ACCOUNT_ENTRIES).alias("accounts"))
    amounts = (postings.where(F.col("debet_amount").isNotNull()).groupBy("oper_date")
               .agg(F.kll_sketch_agg_double("debet_amount", AMOUNT_ITEMS).alias("amounts")))
    return accounts.join(amounts, "oper_date", "left").withColumnRenamed("oper_date", "on_date")


class Activity:
    """Keeps the summaries of posting days in a table."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.create_table("dm", SUMMARIES, SCHEMA)

    def refresh(self, postings: DataFrame, days: Sequence[dt.date] | None = None) -> None:
        """Summarise ``days`` anew, or all days that ``postings`` has."""
        kept = self.wh.read("dm", SUMMARIES)
        kept = kept.where(~F.col("on_date").isin(list(days)) if days else F.lit(days is not None))
        if days is not None:
            postings = postings.where(F.col("oper_date").isin(list(days)) if days else F.lit(False))
        self.wh.replace_table("dm", SUMMARIES, kept.unionByName(day_summaries(postings)))

    def trailing(self, start, end, length: int = 30) -> DataFrame:
        """For every day of [start, end], accounts and typical amounts of the ``length`` days that end with it.

        The window runs over one small row a day, so a single task is enough for any
        number of postings.
        """
        days = self.wh.spark.range(1).select(F.explode(day_series(F.date_sub(lit_date(start), length - 1), lit_date(end))).alias("on_date"))
        day = F.datediff("on_date", F.lit(dt.date(1970, 1, 1)))
        window = Window.partitionBy(F.lit(0)).orderBy(day).rangeBetween(1 - length, 0)
        merged = (days.join(self.wh.read("dm", SUMMARIES), "on_date", "left")
                  .select("on_date", F.theta_union_agg("accounts", ACCOUNT_ENTRIES).over(window).alias("accounts"),
                          F.count("amounts").over(window).alias("filled"), F.kll_merge_agg_double("amounts", AMOUNT_ITEMS).over(window).alias("amounts")))
        quantile = lambda q: F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
        return merged.where(F.col("on_date") >= lit_date(start)).select(
            "on_date", F.coalesce(F.theta_sketch_estimate("accounts"), F.lit(0)).cast("long").alias("accounts"),
            quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))


def trailing_month_activity(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Active accounts and typical posting amounts of the last 30 days, for each day of a year."""
    activity = Activity(Warehouse.fresh(spark, "activity"))
    activity.refresh(Detail(spark, source_dir).postings)
    return activity.trailing(start, end)
