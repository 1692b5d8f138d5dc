"""Form 101: the period statement of balances and turnovers by ledger account.

For the period [R - 1 month, R - 1 day] of a report date R, every account
version overlapping the period contributes its rouble opening balance (the
day before the period), its rouble debit and credit turnover over the period,
and its rouble closing balance (the period's last day). Contributions are
grouped by chapter, second-order ledger account (account-number prefix) and
account type, and split into rouble accounts, foreign-currency accounts and
the total.

Balances and turnover of an account are amounts of a period. They meet the versions
of their account in one join on ``account_rk``, however many periods are reported, and
are summed up from there. The chart of accounts joins the sums, not the accounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import report_period
from saldo.functions.ledger import is_rouble, ledger_prefix, prefix_number
from saldo.functions.money import MONEY
from saldo.operators.temporal import HI, LO, overlaps_period
from saldo.schemas import F101_BUCKETS, F101_MEASURES, f101_amount_columns


def latest_overlapping_version(versions: DataFrame) -> DataFrame:
    """Per account and period, the version with the greatest start date."""
    key = ["account_rk", "from_date", "to_date"]
    payload = [c for c in versions.columns if c not in key]
    return (versions.groupBy(*key)
            .agg(F.max_by(F.struct(*payload), F.col(LO)).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in payload]))


def form101(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
            report_date, dedupe_versions: bool = False, with_r_columns: bool = True) -> DataFrame:
    return form101_series(accounts, ledger, balances, turnover, [report_date], dedupe_versions, with_r_columns)


def form101_series(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, turnover: DataFrame,
                   report_dates: Sequence, dedupe_versions: bool = False, with_r_columns: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """The reports of several dates, from one pass over balances and turnover.

    ``by`` names further columns of ``accounts``; each of their values gets reports of its own.
    """
    periods = [report_period(r) for r in report_dates]
    listed = F.array(*(F.struct(F.lit(frm).alias("from_date"), F.lit(to).alias("to_date")) for frm, to in periods))
    each = lambda test: F.inline(F.filter(listed, test))
    overlapped = lambda p: (F.col(LO) <= p["to_date"]) & (F.col(HI).isNull() | (F.col(HI) >= p["from_date"]))
    acc = accounts.where(overlaps_period(min(p[0] for p in periods), max(p[1] for p in periods)))
    own = ["account_rk", *by, ledger_prefix(F.col("account_number")).alias("prefix"), "char_type", is_rouble(F.col("currency_code")).alias("rouble")]
    if dedupe_versions:
        acc = latest_overlapping_version(acc.select(LO, *own, each(overlapped)))
        acc = acc.withColumn("counts_in", F.array(F.struct("from_date", "to_date"))).drop("from_date", "to_date")
    else:
        acc = acc.select(*own, F.filter(listed, overlapped).alias("counts_in"))
    ends = sorted({d for frm, to in periods for d in (frm - dt.timedelta(days=1), to)})
    bal = balances.where(F.col("on_date").isin(ends)).select("account_rk", "on_date", F.col("balance_out_rub").alias("bal"))
    turn = (turnover.where(F.col("on_date").between(F.lit(min(p[0] for p in periods)), F.lit(max(p[1] for p in periods))))
            .select("account_rk", "debet_amount_rub", "credit_amount_rub",
                    each(lambda p: (F.col("on_date") >= p["from_date"]) & (F.col("on_date") <= p["to_date"])))
            .groupBy("account_rk", "from_date", "to_date")
            .agg(F.sum("debet_amount_rub").alias("deb"), F.sum("credit_amount_rub").alias("cre")))
    # A balance closes one period and opens the next; both are told apart only after the join.
    amounts = bal.unionByName(turn, allowMissingColumns=True)
    day = F.col("on_date")
    meant = F.filter("counts_in", lambda p: (p["to_date"] == day) | (p["from_date"] == F.date_add(day, 1)) | (p["from_date"] == F.col("amount_from")))
    joined = acc.join(amounts.withColumnRenamed("from_date", "amount_from").drop("to_date"), "account_rk")
    group = [*by, "prefix", "char_type", "rouble"]
    parts = joined.select(*group, "on_date", "bal", "deb", "cre", F.inline(meant)).select(
        *group, "from_date", "to_date", F.when(day < F.col("from_date"), F.col("bal")).alias("bal_in"), "deb", "cre",
        F.when(day == F.col("to_date"), F.col("bal")).alias("bal_out"))
    parts = parts.unionByName(acc.select(*group, F.inline("counts_in")), allowMissingColumns=True)  # versions without amounts count too

    values = {"balance_in": "bal_in", "turn_deb": "deb", "turn_cre": "cre", "balance_out": "bal_out"}
    key = [*by, "from_date", "to_date", "prefix", "char_type"]
    sums = parts.groupBy(*key, "rouble").agg(*(F.sum(v).alias(v) for v in values.values()))
    chart = ledger.select(F.col("ledger_account").alias("ledger_no"), "chapter")
    rows = (sums.withColumn("prefix_no", prefix_number(F.col("prefix")))
            .join(chart, F.col("prefix_no") == F.col("ledger_no"), "left"))
    rub = F.col("rouble")
    aggs = []
    for m in F101_MEASURES:
        v = F.coalesce(F.col(values[m]), F.lit(0))
        for b in F101_BUCKETS:
            part = {"rub": F.when(rub, v).otherwise(F.lit(0)),
                    "val": F.when(~rub, v).otherwise(F.lit(0)),
                    "total": v}[b]
            aggs.append(F.sum(part).cast(MONEY).alias(f"{m}_{b}"))
    out = (rows.groupBy(*by, "from_date", "to_date", "chapter", F.col("prefix").alias("ledger_account"),
                        F.col("char_type").alias("characteristic"))
           .agg(*aggs))
    cols = [*by, "from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    for c in f101_amount_columns(with_r=with_r_columns):
        cols.append(F.lit(None).cast(MONEY).alias(c) if c.startswith("r_") else F.col(c))
    return out.select(*cols)


def changed_rows(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Report rows in which any amount differs, with the total amounts of both reports; a missing row has none."""
    key = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    amounts = f101_amount_columns(with_r=False)
    each = lambda report, name: report.select(*key, F.struct(*amounts).alias(name), F.lit(name).alias("of"))
    both = (each(published, "published").unionByName(each(restated, "restated"), allowMissingColumns=True)
            .groupBy(*key).agg(*(F.max(F.when(F.col("of") == n, F.col(n))).alias(n) for n in ("published", "restated"))))
    totals = [F.col(f"{n}.{m}_total").alias(f"{n}_{m}") for m in F101_MEASURES for n in ("published", "restated")]
    return both.where(~F.col("published").eqNullSafe(F.col("restated"))).select(*key, *totals)
