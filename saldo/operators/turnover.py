"""Daily account turnover (credit and debit sums per account and day, in own currency and roubles).

One scan of the postings emits two legs per posting (credit side, debit side);
a single grouped sum over (day, account) replaces the per-day union of credit
and debit sums. Partial aggregation on the map side absorbs hot accounts.
The account's currency comes from its balance snapshots (any date); the rate is
the one in force that day, looked up in a bounded day-by-currency calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import lit_date
from saldo.functions.money import MONEY, money, to_rubles
from saldo.operators.temporal import daily_rates
from saldo.schemas import TURNOVER_SCHEMA


def posting_legs(postings: DataFrame, *by: str) -> DataFrame:
    """One row per posting side: (oper_date, account_rk, credit, debit), after the posting's columns ``by``."""
    none = F.lit(None).cast(MONEY)
    return postings.select(
        *by, "oper_date",
        F.inline(F.array(
            F.struct(F.col("credit_account_rk").alias("account_rk"),
                     money("credit_amount").alias("credit"), none.alias("debit")),
            F.struct(F.col("debet_account_rk").alias("account_rk"),
                     none.alias("credit"), money("debet_amount").alias("debit")),
        )))


def account_currency(snapshots: DataFrame) -> DataFrame:
    """account_rk -> currency_rk of its snapshots, and whether they disagree.

    Distinct values are counted with NULL as a value of its own; the check is
    built from min/max/count so it aggregates partially like a sum.
    """
    g = snapshots.groupBy("account_rk").agg(
        F.min("currency_rk").alias("lo"), F.max("currency_rk").alias("hi"),
        F.count_if(F.col("currency_rk").isNull()).alias("nulls"))
    conflict = (F.col("lo") < F.col("hi")) | ((F.col("nulls") > 0) & F.col("lo").isNotNull())
    return g.select("account_rk", F.col("lo").alias("currency_rk"),
                    conflict.alias("currency_conflict"))


def fail_if(df: DataFrame, condition, message: str) -> DataFrame:
    """Keep every row, but fail the job if ``condition`` holds on any of them."""
    return df.where(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def with_rates(daily: DataFrame, snapshots: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Attach currency and rate (or NULL) to rows keyed by (on_date, account_rk)."""
    cur = account_currency(snapshots)
    cal = daily_rates(rates, start, end)
    out = (daily.join(cur, "account_rk", "left")
           .join(F.broadcast(cal), ["currency_rk", "on_date"], "left"))  # currencies x days: small, and few keys to spread rows by
    out = fail_if(out, F.coalesce(F.col("currency_conflict"), F.lit(False)),
                  "account snapshots hold more than one currency")
    return fail_if(out, F.coalesce(F.col("matches"), F.lit(0)) > 1,
                   "two exchange-rate rows match one day")


def daily_sides(postings: DataFrame, start, end, *by: str) -> DataFrame:
    """Sums of both posting sides per day, account and ``by`` within [start, end]; sums of parts can be added up."""
    legs = posting_legs(postings.where(F.col("oper_date").between(lit_date(start), lit_date(end))), *by)
    return (legs.groupBy(*by, F.col("oper_date").alias("on_date"), "account_rk")
            .agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit")))


def account_turnover(postings: DataFrame, snapshots: DataFrame, rates: DataFrame,
                     start, end) -> DataFrame:
    """Turnover mart rows for every day of [start, end] (no rows when start > end)."""
    return in_roubles(daily_sides(postings, start, end), snapshots, rates, start, end)


def in_roubles(daily: DataFrame, snapshots: DataFrame, rates: DataFrame, start, end, *by: str) -> DataFrame:
    """Turnover mart rows from daily sums of both sides, after the columns ``by`` of ``daily``."""
    out = with_rates(daily, snapshots, rates, start, end)
    credit = money(F.coalesce(F.col("credit"), F.lit(0)))
    debit = money(F.coalesce(F.col("debit"), F.lit(0)))
    rate = F.col("reduced_cource")
    return out.select(
        *by, "on_date", "account_rk",
        credit.alias("credit_amount"), to_rubles(credit, rate).alias("credit_amount_rub"),
        debit.alias("debet_amount"), to_rubles(debit, rate).alias("debet_amount_rub"))


def turnover_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Turnover rows that lead from ``before`` to ``after`` when added; days and accounts without a change have none."""
    keys, amounts = TURNOVER_SCHEMA.names[:2], TURNOVER_SCHEMA.names[2:]
    taken = before.select(*keys, *((-F.col(c)).alias(c) for c in amounts))
    sums = after.unionByName(taken).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in amounts))
    return sums.where(F.greatest(*(F.abs(c) for c in amounts)) > 0)
