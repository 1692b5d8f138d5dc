"""Versioned dimensions: validity on a day, period overlap, and daily rate calendars.

Versions are valid from ``data_actual_date`` to ``data_actual_end_date``, both
inclusive. A NULL end date is valid on no day (a point-in-time test with
BETWEEN never matches it); only the period-overlap filter of Form 101 treats a
NULL end as open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import day_series, lit_date

LO, HI = "data_actual_date", "data_actual_end_date"


def valid_on(day: Column | dt.date, lo: str = LO, hi: str = HI) -> Column:
    d = lit_date(day) if isinstance(day, (dt.date, str)) else day
    return (F.col(lo) <= d) & (d <= F.col(hi))


def valid_within(start, end, lo: str = LO, hi: str = HI) -> Column:
    """Versions valid on at least one day of [start, end] (NULL end: never)."""
    return (F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi))
            & (F.col(lo) <= lit_date(end)) & (F.col(hi) >= lit_date(start)))


def overlaps_period(frm, to, lo: str = LO, hi: str = HI) -> Column:
    """Starts by the period end and ends on or after its start, or is open."""
    return (F.col(lo) <= lit_date(to)) & (F.col(hi).isNull() | (F.col(hi) >= lit_date(frm)))


def clipped_days(start, end, lo: str = LO, hi: str = HI) -> Column:
    """The days of a version inside [start, end], as an array."""
    return day_series(F.greatest(F.col(lo), lit_date(start)), F.least(F.col(hi), lit_date(end)))


def daily_rates(rates: DataFrame, start, end) -> DataFrame:
    """(currency_rk, on_date) -> rate in force, with the number of matching rows.

    The result has one row per currency and day of [start, end] covered by a
    rate version, so it is bounded by currencies x days and joins by equality.
    ``matches`` > 1 marks an ambiguous day; callers fail on it where it is used.
    """
    days = (rates.where(valid_within(start, end))
            .select("currency_rk", "reduced_cource",
                    F.explode(clipped_days(start, end)).alias("on_date")))
    return (days.groupBy("currency_rk", "on_date")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.max("reduced_cource").alias("reduced_cource")))


def rate_calendar(rates: DataFrame, currencies: DataFrame, start, end) -> DataFrame:
    """Every (on_date, currency_rk) of [start, end] for the given currencies, with the rate or NULL."""
    days = currencies.select("currency_rk").distinct().select(
        "currency_rk", F.explode(day_series(lit_date(start), lit_date(end))).alias("on_date"))
    return days.join(daily_rates(rates, start, end), ["currency_rk", "on_date"], "left")


def overlapping_pairs(versions: DataFrame, key: str, lo: str = LO, hi: str = HI) -> DataFrame:
    """Pairs of versions of one key whose closed intervals share a day.

    Versions with a NULL end take no part. Each version meets only versions of
    its own key, so the join fans out by versions per key, not by table size.
    """
    v = versions.where(F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi))).select(key, lo, hi)
    a, b = v.alias("a"), v.alias("b")
    return (a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}"))
                   & (F.col(f"a.{lo}") < F.col(f"b.{lo}"))
                   & (F.col(f"b.{lo}") <= F.col(f"a.{hi}")))
            .select(F.col(f"a.{key}").alias(key), F.col(f"a.{lo}").alias("first_start"),
                    F.col(f"b.{lo}").alias("second_start")))
