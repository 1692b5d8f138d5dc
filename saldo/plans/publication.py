"""Form 101 as published: what each report said, and from when to when it said so.

Every publication restates all earlier months from the postings that have arrived by
then. Published amounts are never overwritten: where a total changes, the version in
force is closed on the day before and a new one begins. So the reports as known on any
day can be asked for.

Postings are read once. What arrived between two publications is kept as daily sums by
account. A report is a sum of turnover and balances, and a balance is a sum of turnover, so
each arrival adds an amount of its own to the reports of all periods. Those amounts are
computed for all publications together, and each publication adds up the ones so far.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import as_date, lit_date, month_starts, report_period
from saldo.operators.balances import opening_balance
from saldo.operators.form101 import form101_series
from saldo.operators.periods import OPEN_END, balance_periods, on_days
from saldo.operators.turnover import daily_sides, in_roubles
from saldo.plans.marts import SEED_DATE, YEAR_END, YEAR_START, Inputs
from saldo.plans.warehouse import Warehouse
from saldo.schemas import F101_MEASURES, F101_SCHEMA, TURNOVER_SCHEMA
from saldo.session import session_conf, staged
from saldo.sources.tables import Detail

# A task sorts its accounts several times over; with small partitions its memory stays the same however many accounts there are.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}
SUM = T.DecimalType(33, 8)  # what a sum of money amounts needs
HISTORY, ARRIVED = "dm_f101_history", "arrived_turnover"
REPORT_ROW = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
TOTALS = [f"{m}_total" for m in F101_MEASURES]
HISTORY_SCHEMA = T.StructType([*(F101_SCHEMA[c] for c in REPORT_ROW), T.StructField("known_from", T.DateType()),
                               T.StructField("known_to", T.DateType()), *(F101_SCHEMA[c] for c in TOTALS)])


def next_versions(history: DataFrame, report: DataFrame, day) -> DataFrame:
    """``history`` after ``report`` (report rows with their totals) is published on ``day``."""
    day, totals = lit_date(day), F.struct(*TOTALS)
    in_force = history.where("known_to is null").select(*REPORT_ROW, "known_from", totals.alias("old"), F.lit(None).cast(totals_type(report)).alias("new"))
    published = report.select(*REPORT_ROW, F.lit(None).cast("date").alias("known_from"), F.lit(None).cast(totals_type(report)).alias("old"), totals.alias("new"))
    rows = in_force.unionByName(published).groupBy(*REPORT_ROW).agg(*(F.max(c).alias(c) for c in ("known_from", "old", "new")))
    version = lambda start, end, amounts: F.struct(start.alias("known_from"), end.cast("date").alias("known_to"), amounts.alias("amounts"))
    kept = version(F.col("known_from"), F.lit(None), F.col("old"))
    closed, begun = version(F.col("known_from"), F.date_sub(day, 1), F.col("old")), version(day, F.lit(None), F.col("new"))
    versions = (F.when(F.col("old").eqNullSafe(F.col("new")), F.array(kept)).when(F.col("old").isNull(), F.array(begun))
                .when(F.col("new").isNull(), F.array(closed)).otherwise(F.array(closed, begun)))
    changed = rows.select(*REPORT_ROW, F.inline(versions)).select(*REPORT_ROW, "known_from", "known_to", "amounts.*")
    return history.where("known_to is not null").unionByName(changed)


def totals_type(report: DataFrame) -> T.StructType:
    return T.StructType([report.schema[c] for c in TOTALS])


class Publications:
    """Publishes Form 101 from postings that have a day of arrival (arrived_on)."""

    def __init__(self, wh: Warehouse, inputs: Inputs, seed_date=SEED_DATE):
        self.wh, self.inputs, self.seed_date = wh, inputs, as_date(seed_date)
        self.start = self.seed_date + dt.timedelta(days=1)
        wh.create_table("dm", HISTORY, HISTORY_SCHEMA)
        wh.create_table("dm", ARRIVED, T.StructType([
            T.StructField("on_date", T.DateType()), T.StructField("account_rk", T.LongType()), T.StructField("credit", SUM),
            T.StructField("debit", SUM), T.StructField("arrived_before", T.DateType())]), ("arrived_before",))

    def history(self) -> DataFrame:
        return self.wh.read("dm", HISTORY)

    def as_known_on(self, day) -> DataFrame:
        """The reports as they stood on ``day``."""
        d = lit_date(day)
        return self.history().where((F.col("known_from") <= d) & (F.col("known_to").isNull() | (F.col("known_to") >= d))).drop("known_from", "known_to")

    def publish(self, day, report_dates: Sequence, arrived_from=None) -> None:
        """Publish the reports of ``report_dates`` from all postings that arrived before ``day``.

        ``arrived_from`` is the day of the publication before, whose postings are known.
        Repeating a publication changes nothing.
        """
        self.publish_all({as_date(day): report_dates}, arrived_from)

    def publish_all(self, publications: Mapping[dt.date, Sequence], arrived_from=None) -> None:
        """Publish on several days, in their order; ``publications`` has the report dates of each day."""
        days = sorted(publications)
        new = self.inputs.postings.where(F.col("arrived_on") < lit_date(days[-1]))
        if arrived_from:
            new = new.where(F.col("arrived_on") >= lit_date(arrived_from))
        following = F.filter(F.array(*map(lit_date, days)), lambda d: d > F.col("arrived_on"))
        sums = daily_sides(new.withColumn("arrived_before", following[0]), self.start, OPEN_END, "arrived_before")
        self.wh.replace_slices("dm", ARRIVED, sums, [{"arrived_before": d} for d in days])
        with session_conf(self.wh.spark, **SMALL_TASKS):
            added = self._added(days, sorted({r for dates in publications.values() for r in dates})).checkpoint()
        for day in days:
            ends = [report_period(r)[1] for r in publications[day]]
            report = (added.where((F.col("published_on") <= lit_date(day)) & F.col("to_date").isin(ends)).groupBy(*REPORT_ROW)
                      .agg(*(F.sum(c).cast(F101_SCHEMA[c].dataType).alias(c) for c in TOTALS)))
            self.wh.replace_table("dm", HISTORY, next_versions(self.history(), report, day))

    def _turnover_added(self, days: Sequence[dt.date], end: dt.date) -> DataFrame:
        """What the arrivals before each of ``days`` add to the turnover mart's rows up to ``end``.

        Roubles are rounded once for all that is known of a day, so they are the difference of two such amounts.
        """
        arrivals = Window.partitionBy("account_rk", "on_date").orderBy("arrived_before")
        known = self.wh.read("dm", ARRIVED).where((F.col("arrived_before") <= lit_date(days[-1])) & (F.col("on_date") <= lit_date(end)))
        so_far = known.repartition("account_rk").withColumns({c: F.sum(c).over(arrivals) for c in ("credit", "debit")})
        turnover = in_roubles(so_far, self.inputs.snapshots, self.inputs.rates, self.start, end, "arrived_before")
        return turnover.select(F.greatest("arrived_before", lit_date(days[0])).alias("published_on"), "on_date", "account_rk",
                               *((F.col(c) - F.coalesce(F.lag(c).over(arrivals), F.lit(0))).alias(c) for c in TURNOVER_SCHEMA.names[2:]))

    def _added(self, days: Sequence[dt.date], report_dates: Sequence) -> DataFrame:
        """What each of the publications on ``days`` adds to the reports of ``report_dates``.

        An account and a publication that changes it together take the place of the account. The first
        publication has all accounts and their opening balances.
        """
        periods = [report_period(r) for r in report_dates]
        end, first = max(to for _, to in periods), lit_date(days[0])
        of = lambda published_on: F.struct("account_rk", published_on.alias("published_on")).alias("account_rk")
        turnover = staged(self._turnover_added(days, end), "turnover-added")
        changed = turnover.groupBy("account_rk").agg(F.collect_set("published_on").alias("changed_on"))
        accounts = (self.inputs.accounts.join(changed, "account_rk", "left")
                    .withColumn("published_on", F.explode(F.array_union(F.array(first), F.coalesce("changed_on", F.array(first))))).drop("changed_on"))
        accounts = staged(accounts.withColumn("account_rk", of(F.col("published_on"))), "accounts-changed")
        turnover = turnover.withColumn("account_rk", of(F.col("published_on"))).drop("published_on")
        seed = opening_balance(self.inputs.snapshots, self.inputs.rates, self.seed_date).withColumn("account_rk", of(first))
        ends = sorted({d for frm, to in periods for d in (frm - dt.timedelta(days=1), to) if d >= self.start})
        balances = on_days(balance_periods(accounts, turnover, seed, self.start, end), ends).select(seed.columns).unionByName(seed)
        return form101_series(accounts, self.inputs.ledger, balances, turnover, report_dates, with_r_columns=False, by=["published_on"])


def form101_publication_history(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """A year of monthly publications from postings as they arrive, each restating the months before."""
    d = Detail(spark, source_dir)
    inputs = Inputs(d.raw("ft_posting_feed"), d.snapshots, d.accounts, d.rates, d.ledger)
    publications = Publications(Warehouse.fresh(spark, "published"), inputs)
    days = month_starts(start, end + dt.timedelta(days=1))[1:]
    publications.publish_all({day: days[:number] for number, day in enumerate(days, 1)})
    return publications.history()
