"""Opening balances and daily closing balances of accounts.

The daily recurrence "today = yesterday + signed turnover" is evaluated for a
whole date range at once. An account's balance restarts from 0 after any day
on which it has no valid version or no known type. Between two days on which an
account has postings or a new version its balance stays the same, so balances are
computed for such periods, and written out day by day only at the end: what is
shuffled and sorted grows with the inputs, not with accounts x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import lit_date
from saldo.functions.money import MONEY, money, to_rubles
from saldo.operators.periods import balance_steps, each_day
from saldo.operators.temporal import daily_rates
from saldo.operators.turnover import fail_if
from saldo.schemas import BALANCE_SCHEMA


def opening_balance(snapshots: DataFrame, rates: DataFrame, seed_date) -> DataFrame:
    """Seed rows: the snapshot of ``seed_date`` with its rouble value at the rate in force."""
    d = lit_date(seed_date)
    snap = snapshots.where(F.col("on_date") == d)
    cal = daily_rates(rates, seed_date, seed_date)
    out = snap.join(cal, ["currency_rk", "on_date"], "left")
    out = fail_if(out, F.coalesce(F.col("matches"), F.lit(0)) > 1,
                  "two exchange-rate rows match the seed day")
    bal = money("balance_out")
    return out.select("on_date", "account_rk", bal.alias("balance_out"),
                      to_rubles(bal, F.col("reduced_cource")).alias("balance_out_rub"))


def account_balances(accounts: DataFrame, turnover: DataFrame, previous: DataFrame | None,
                     start, end) -> DataFrame:
    """Closing balance of every account valid on each day of [start, end].

    ``previous`` holds balances of the day before ``start`` (account_rk,
    balance_out, balance_out_rub); missing or NULL counts as 0. Fails when an
    account has two versions valid on one day.
    """
    return each_day(balance_steps(accounts, turnover, previous, start, end)).select(*BALANCE_SCHEMA.names)


def corrected_balances(balances: DataFrame, accounts: DataFrame, change: DataFrame, start, end) -> DataFrame:
    """``balances`` of [start, end] after the turnover has changed by ``change``.

    A balance is a sum of signed turnover. So the change is summed up by itself, up to
    the next day on which its account starts from 0 again, and added to what is there.
    Only the accounts in ``change`` are computed; all others keep their rows.
    """
    touched = accounts.join(change.select("account_rk").distinct(), "account_rk", "left_semi")
    more = account_balances(touched, change, None, start, end).toDF("on_date", "account_rk", "more", "more_rub")
    plus = lambda balance, by: (F.col(balance) + F.coalesce(F.col(by), F.lit(0))).cast(MONEY).alias(balance)
    return (balances.where(F.col("on_date").between(lit_date(start), lit_date(end))).join(more, ["on_date", "account_rk"], "left")
            .select("on_date", "account_rk", plus("balance_out", "more"), plus("balance_out_rub", "more_rub")))
