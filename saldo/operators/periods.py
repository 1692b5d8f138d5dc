"""Histories as periods: one row per run of days on which nothing changes.

An account's balance changes only on days with postings and where a version of the
account begins or ends. Periods are built from these days alone, so their number
follows the postings, not accounts times days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, lit_date
from saldo.functions.ledger import balance_sign
from saldo.functions.money import MONEY
from saldo.operators.temporal import HI, LO, valid_within
from saldo.operators.turnover import fail_if

OPEN_END = dt.date(2050, 12, 31)  # end of a version that is still in force
AMOUNTS = ("debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub", "seed", "seed_rub")


def joined_runs(periods: DataFrame, key: str, values: Sequence[str], lo: str = "from_date", hi: str = "to_date") -> DataFrame:
    """Join periods of one ``key`` that follow each other without a gap and agree in all ``values`` (nulls agree).

    Fails if two periods of a key share a day.
    """
    by_day = Window.partitionBy(key).orderBy(lo)
    before = lambda c: F.lag(c).over(by_day)
    same = F.date_add(before(hi), 1) == F.col(lo)
    for v in values:
        same &= before(v).eqNullSafe(F.col(v))
    marked = periods.select("*", F.coalesce(same, F.lit(False)).alias("goes_on"), F.coalesce(before(hi) >= F.col(lo), F.lit(False)).alias("shares_day"))
    marked = fail_if(marked, F.col("shares_day"), f"two periods of one {key} share a day")
    run = F.count_if(~F.col("goes_on")).over(by_day)
    return (marked.select("*", run.alias("run")).groupBy(key, "run")
            .agg(F.min(lo).alias(lo), F.max(hi).alias(hi), *(F.any_value(v).alias(v) for v in values)).drop("run"))


def balance_periods(accounts: DataFrame, turnover: DataFrame, previous: DataFrame | None, start, end) -> DataFrame:
    """Closing balances within [start, end] as (account_rk, from_date, to_date, balance_out, balance_out_rub).

    Written out day by day, the periods are the rows of ``account_balances`` for the
    same input. Periods that follow each other differ.
    """
    return joined_runs(balance_steps(accounts, turnover, previous, start, end), "account_rk", ["balance_out", "balance_out_rub"])


def balance_steps(accounts: DataFrame, turnover: DataFrame, previous: DataFrame | None, start, end) -> DataFrame:
    """Like ``balance_periods``, but a new period begins on every day with turnover or a new version.

    So a period lies within one version of its account. An account has a balance while a
    version is valid, it is null while the type is unknown, and starts from 0 after such a
    time or a gap. ``previous`` holds the balances of the day before ``start``.
    """
    s, e = as_date(start), as_date(end)
    none = {c: F.lit(None).cast(MONEY).alias(c) for c in AMOUNTS}
    no_version = F.lit(None).cast("struct<until: date, sign: int>").alias("version")
    amounts = lambda **given: [given[c].cast(MONEY).alias(c) if c in given else none[c] for c in AMOUNTS]
    versions = accounts.where(valid_within(s, e)).select(
        "account_rk", F.greatest(F.col(LO), lit_date(s)).alias("on_date"),
        F.struct(F.least(F.col(HI), lit_date(e)).alias("until"), balance_sign(F.col("char_type")).cast("int").alias("sign")).alias("version"), *amounts())
    moves = turnover.where(F.col("on_date").between(lit_date(s), lit_date(e))).select(
        "account_rk", "on_date", no_version, *amounts(**{c: F.col(c) for c in AMOUNTS[:4]}))
    parts = versions.unionByName(moves)
    if previous is not None:
        parts = parts.unionByName(previous.select("account_rk", lit_date(s).alias("on_date"), no_version,
                                                  *amounts(seed=F.col("balance_out"), seed_rub=F.col("balance_out_rub"))))

    # The one shuffle: everything about an account meets in one partition.
    points = (parts.repartition("account_rk").groupBy("account_rk", "on_date")
              .agg(F.count("version").alias("begun"), F.max("version").alias("own"), *(F.sum(c).alias(c) for c in AMOUNTS)))
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    points = points.select("*", F.last("own", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    clash = (F.col("begun") > 1) | ((F.col("begun") == 1) & F.coalesce(F.col("earlier.until") >= F.col("on_date"), F.lit(False)))
    points = fail_if(points, clash, "an account has two versions valid on one day").withColumn("now", F.coalesce("own", "earlier"))
    goes_on = ((F.date_add(F.col("earlier.until"), 1) == F.col("on_date")) & F.col("earlier.sign").isNotNull() & F.col("own.sign").isNotNull())
    restarts = F.col("own").isNotNull() & ~F.coalesce(goes_on, F.lit(False))
    valid = points.select("*", F.count_if(restarts).over(by_day).alias("stretch")).where(F.col("now.until") >= F.col("on_date"))

    def balance(debit: str, credit: str, seed: str):
        flow = F.coalesce(F.col(debit), F.lit(0)) - F.coalesce(F.col(credit), F.lit(0))
        change = F.when(F.col("now.sign") == 1, flow).when(F.col("now.sign") == -1, -flow) + F.coalesce(F.col(seed), F.lit(0))
        total = F.sum(change).over(Window.partitionBy("account_rk", "stretch").orderBy("on_date").rowsBetween(Window.unboundedPreceding, 0))
        return F.when(F.col("now.sign").isNotNull(), total).cast(MONEY)

    until = F.least(F.col("now.until"), F.date_sub(F.lead("on_date").over(by_day), 1))
    return valid.select("account_rk", F.col("on_date").alias("from_date"), until.alias("to_date"),
                        balance("debet_amount", "credit_amount", "seed").alias("balance_out"),
                        balance("debet_amount_rub", "credit_amount_rub", "seed_rub").alias("balance_out_rub"))


def each_day(periods: DataFrame) -> DataFrame:
    """One row for every day of ``periods``, with the day as on_date."""
    return periods.select(F.explode(F.sequence("from_date", "to_date")).alias("on_date"), "*").drop("from_date", "to_date")


def on_days(periods: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The rows of ``periods`` on each of ``days``, with the day as on_date."""
    within = F.filter(F.array(*map(lit_date, days)), lambda d: (d >= F.col("from_date")) & (d <= F.col("to_date")))
    return periods.select(F.explode(within).alias("on_date"), "*").drop("from_date", "to_date")


def versions_from_lists(lists: DataFrame, known: DataFrame | None = None, listed_to: dt.date | None = None,
                        key: str = "account_rk", day: str = "list_date") -> DataFrame:
    """Versions with validity dates from full lists: every row of ``lists`` is an account as it was on ``day``.

    A version lasts for a run of days on which an account is listed with the same
    columns; if that includes the last day, its end stays open. ``known`` has the versions
    that earlier lists, up to ``listed_to``, gave, so lists can be taken as they come.
    Fails if an account is listed twice on one day.
    """
    values = [c for c in lists.columns if c not in (key, day)]
    periods = lists.select(key, F.col(day).alias(LO), F.col(day).alias(HI), *values)
    last = lists.agg(F.max(day)).first()[0] or listed_to
    if known is not None:
        end = F.when(F.col(HI) == lit_date(OPEN_END), lit_date(listed_to)).otherwise(F.col(HI))
        periods = periods.unionByName(known.withColumn(HI, end))
    versions = joined_runs(periods, key, values, LO, HI)
    return versions.select(LO, F.when(F.col(HI) == F.lit(last), lit_date(OPEN_END)).otherwise(F.col(HI)).alias(HI), key, *values)
