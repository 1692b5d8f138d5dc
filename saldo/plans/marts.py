"""Mart runs: opening balances, turnover, balances and Form 101.

Every job reads its inputs as DataFrames, computes one set-based plan for its
whole date range, and replaces exactly the slices it covers.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, day_series, days_between, lit_date, report_period
from saldo.functions.money import WIDE
from saldo.operators.balances import corrected_balances, opening_balance
from saldo.operators.form101 import changed_rows, form101
from saldo.operators.periods import balance_steps
from saldo.operators.turnover import account_turnover, turnover_change
from saldo.plans.audit import Audit, range_subject
from saldo.plans.warehouse import BALANCE, F101, F101_RESTATED, TURNOVER, Warehouse
from saldo.schemas import BALANCE_SCHEMA, F101_SCHEMA, TURNOVER_SCHEMA, f101_amount_columns
from saldo.sources.tables import Detail

# The standard scenario: seed on the last day of 2017, marts for January 2018,
# Form 101 as of 1 February 2018.
SEED_DATE = dt.date(2017, 12, 31)
MONTH_START, MONTH_END = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
YEAR_START, YEAR_END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)
REPORT_DATE = dt.date(2018, 2, 1)


@dataclass
class Inputs:
    """Detail tables as loaded, as DataFrames."""
    postings: DataFrame
    snapshots: DataFrame
    accounts: DataFrame
    rates: DataFrame
    ledger: DataFrame

    @classmethod
    def from_detail(cls, d: Detail) -> "Inputs":
        return cls(d.postings, d.snapshots, d.accounts, d.rates, d.ledger)

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "Inputs":
        return cls.from_detail(Detail(spark, source_dir))


class Marts:
    """The mart jobs over one warehouse."""

    def __init__(self, wh: Warehouse, inputs: Inputs, audit: Audit | None = None):
        self.wh = wh
        self.inputs = inputs
        self.audit = audit or Audit(wh)
        wh.create_marts()

    # -- reads -------------------------------------------------------------
    def turnover(self) -> DataFrame:
        return self.wh.read("dm", TURNOVER).select(*TURNOVER_SCHEMA.names)

    def balances(self) -> DataFrame:
        return self.wh.read("dm", BALANCE).select(*BALANCE_SCHEMA.names)

    def report(self) -> DataFrame:
        return self.wh.read("dm", F101).select(*F101_SCHEMA.names)

    # -- jobs --------------------------------------------------------------
    def seed(self, seed_date=SEED_DATE, audited: bool = True) -> None:
        """Make the opening snapshot of ``seed_date`` the only content of the balance mart.

        The mart notes the seed before and after it is written. Balances that are
        older than the latest seed count as unfinished.
        """
        rows = opening_balance(self.inputs.snapshots, self.inputs.rates, seed_date)
        with self.audit.around(("seed", as_date(seed_date).isoformat())) if audited else contextlib.nullcontext():
            self.wh.note("dm", BALANCE, seed_date=as_date(seed_date), seed_before=self.audit.next_id(), seed_written=False)
            self.wh.replace_slices("dm", BALANCE, rows, self.wh.slices("dm", BALANCE))
            self.wh.note("dm", BALANCE, seed_written=True)

    def fill_turnover(self, start, end, postings: DataFrame | None = None) -> None:
        """Replace the turnover slices of every day of [start, end], empty days included."""
        self.refill_turnover(days_between(start, end), postings, range_subject(as_date(start), as_date(end)))

    def refill_turnover(self, days: list[dt.date], postings: DataFrame | None = None, subject: str = "recompute") -> None:
        """Replace the turnover slices of ``days``, given in order, which may have gaps."""
        postings = self.inputs.postings if postings is None else postings
        with self.audit.around(("turnover", subject), *_day_work("turnover_day", days)):
            if days:
                if len(days) <= (days[-1] - days[0]).days:
                    postings = postings.where(F.col("oper_date").isin(days))
                rows = account_turnover(postings, self.inputs.snapshots, self.inputs.rates, days[0], days[-1])
                self.wh.replace_slices("dm", TURNOVER, rows, [{"on_date": d} for d in days])

    def fill_balances(self, start, end) -> None:
        """Replace balance slices of [start, end], each day building on the day before.

        The day before ``start`` is read from the balance mart.
        """
        s, e = as_date(start), as_date(end)
        days = days_between(s, e)
        with self.audit.around(("balance", range_subject(s, e)), *_day_work("balance_day", days)):
            previous = (self.balances().where(F.col("on_date") == F.lit(s - dt.timedelta(days=1)))
                        .select("account_rk", "balance_out", "balance_out_rub"))
            steps = balance_steps(self.inputs.accounts, self.turnover(), previous, s, e)
            self.wh.replace_slices("dm", BALANCE, steps, [{"on_date": d} for d in days])

    def fill_form101(self, report_date=REPORT_DATE, dedupe_versions: bool = False, table: str = F101) -> None:
        frm, to = report_period(report_date)
        with self.audit.around(("form101", range_subject(frm, to))):
            rows = form101(self.inputs.accounts, self.inputs.ledger, self.balances(), self.turnover(),
                           report_date, dedupe_versions=dedupe_versions)
            self.wh.replace_slices("dm", table, rows, [{"from_date": frm, "to_date": to}])

    def build(self, seed_date=SEED_DATE, start=MONTH_START, end=MONTH_END,
              report_dates=(REPORT_DATE,)) -> DataFrame:
        """Seed, turnover, balances, then Form 101; returns each mart's row count."""
        self.seed(seed_date, audited=False)
        self.fill_turnover(start, end)
        self.fill_balances(start, end)
        for r in report_dates:
            self.fill_form101(r)
        return self.counts()

    def catch_up_balances(self, start, end) -> None:
        """Refill balances from the first day of [start, end] that is behind, to ``end``.

        A seed that was not finished is written again.
        """
        seed = self.wh.notes("dm", BALANCE)
        if seed.get("seed_written") == "False":
            self.seed(seed["seed_date"], audited=False)
        day = self._first_behind(start, end)
        if day:
            self.fill_balances(day, end)

    def _first_behind(self, start, end) -> dt.date | None:
        """The first day whose balances were not finished, or whose turnover or seed was written after them."""
        seeded = int(self.wh.notes("dm", BALANCE).get("seed_before", 0))
        turnover, balances = self.audit.days("turnover_day"), self.audit.days("balance_day")
        for day in days_between(start, end):
            if _unfinished(balances, day) or max(turnover.get(day, (-1, -1))[1], seeded - 1) > balances[day][0]:
                return day
        return None

    def recompute_after_append(self, days: list[dt.date], start, end) -> None:
        """After postings were appended on ``days``: refill the turnover of those within [start, end], then balances."""
        self.refill_changed(sorted(d for d in days if as_date(start) <= d <= as_date(end)), start, end)

    def refill_changed(self, days: list[dt.date], start, end, postings: DataFrame | None = None, subject: str = "recompute") -> None:
        """Refill the turnover of ``days``, given in order, and bring the balances of [start, end] up to date.

        If they were up to date before, only the difference is carried forward. Should
        that be stopped, the log shows these days as unfinished, and they are filled anew.
        """
        within = [d for d in days if as_date(start) <= d <= as_date(end)]
        of_days = lambda: self.turnover().where(F.col("on_date").isin(within))
        before = of_days().checkpoint() if within and self._first_behind(start, end) is None else None
        if days:
            self.refill_turnover(days, postings, subject)
        if before is not None:
            self._carry_forward(turnover_change(before, of_days()), within[0], as_date(end))
        self.catch_up_balances(start, end)

    def _carry_forward(self, change: DataFrame, start: dt.date, end: dt.date) -> None:
        days = days_between(start, end)
        with self.audit.around(("balance", range_subject(start, end)), *_day_work("balance_day", days)):
            rows = corrected_balances(self.balances(), self.inputs.accounts, change, start, end)
            self.wh.replace_slices("dm", BALANCE, rows, [{"on_date": d} for d in days])

    def resume(self, start, end) -> None:
        """Finish a stopped run over [start, end], wherever it stopped.

        A day whose latest start event has no end after it is written again as a
        whole, with all days after it.
        """
        logged = self.audit.days("turnover_day")
        open_days = [d for d in days_between(start, end) if _unfinished(logged, d)]
        if open_days:
            self.fill_turnover(open_days[0], end)
        self.catch_up_balances(start, end)

    def day_log(self, start, end) -> DataFrame:
        """What the turnover mart holds for each day of [start, end], and how often the log saw it start and end."""
        days = self.wh.spark.range(1).select(F.explode(day_series(lit_date(start), lit_date(end))).alias("on_date"))
        held = self.turnover().groupBy("on_date").agg(
            F.count("*").alias("turnover_rows"), F.sum("credit_amount_rub").alias("credit_rub"), F.sum("debet_amount_rub").alias("debet_rub"))
        seen = (self.audit.events().where(F.col("job") == "turnover_day").groupBy(F.to_date("subject").alias("on_date"))
                .agg(F.count_if(F.col("event") == "start").alias("starts"), F.count_if(F.col("event") == "end").alias("ends")))
        none = F.lit(0)
        return days.join(held, "on_date", "left").join(seen, "on_date", "left").select(
            "on_date", F.coalesce("turnover_rows", none).alias("turnover_rows"),
            *(F.coalesce(c, none).cast(WIDE).alias(c) for c in ("credit_rub", "debet_rub")),
            *(F.coalesce(c, none).alias(c) for c in ("starts", "ends")))

    def counts(self) -> DataFrame:
        def n(name, df):
            return df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart_name"), "row_count")
        return (n(TURNOVER, self.wh.read("dm", TURNOVER))
                .unionByName(n(BALANCE, self.wh.read("dm", BALANCE)))
                .unionByName(n(F101, self.wh.read("dm", F101))))


def _unfinished(logged: dict[dt.date, tuple[int, int]], day: dt.date) -> bool:
    started, ended = logged.get(day, (-1, -1))
    return ended <= started


def _day_work(job: str, days: list[dt.date]) -> list[tuple[str, str]]:
    return [(job, d.isoformat()) for d in days]


def marts_for(spark: SparkSession, source_dir: str, label: str) -> Marts:
    """Mart jobs over a fresh warehouse, reading the detail tables of ``source_dir`` as loaded.

    Reference tables are re-read from Parquet on each pass, which keeps column
    pruning and filter pushdown (a checkpointed copy would lose both).
    """
    return Marts(Warehouse.fresh(spark, label), Inputs.from_source(spark, source_dir))


def _range(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("on_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


# -- the standard runs, reading a folder of detail tables --------------------

def opening_balance_seed(spark: SparkSession, source_dir: str, seed_date=SEED_DATE) -> DataFrame:
    """Empty the balance mart and seed it with the snapshot of the seed day, in roubles too."""
    m = marts_for(spark, source_dir, "seed")
    m.seed(seed_date)
    return m.balances()


def account_turnover_day(spark: SparkSession, source_dir: str,
                         day=dt.date(2018, 1, 15)) -> DataFrame:
    """Turnover of each account posted to on one day (mart slice of that day)."""
    m = marts_for(spark, source_dir, "turnover-day")
    m.fill_turnover(day, day)
    return _range(m.turnover(), day, day)


def account_turnover_range(spark: SparkSession, source_dir: str,
                           start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Daily turnover over a date range, one set-based run."""
    m = marts_for(spark, source_dir, "turnover-range")
    m.fill_turnover(start, end)
    return _range(m.turnover(), start, end)


def account_balance_day(spark: SparkSession, source_dir: str, day=MONTH_START,
                        seed_date=SEED_DATE) -> DataFrame:
    """Closing balances of one day from the previous day's balances and the day's turnover."""
    m = marts_for(spark, source_dir, "balance-day")
    m.seed(seed_date, audited=False)
    m.fill_turnover(day, day)
    m.fill_balances(day, day)
    return _range(m.balances(), day, day)


def account_balance_range(spark: SparkSession, source_dir: str, start=MONTH_START,
                          end=MONTH_END, seed_date=SEED_DATE) -> DataFrame:
    """Daily closing balances of all valid accounts over a range, chained day to day."""
    m = marts_for(spark, source_dir, "balance-range")
    m.seed(seed_date, audited=False)
    m.fill_turnover(start, end)
    m.fill_balances(start, end)
    return _range(m.balances(), start, end)


def build_data_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole mart run for January 2018 and its Form 101; returns mart row counts."""
    return marts_for(spark, source_dir, "build").build()


def form101_report(spark: SparkSession, source_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Form 101 for the month before the report date, from freshly built marts."""
    frm, to = report_period(report_date)
    m = marts_for(spark, source_dir, "form101")
    m.build(start=frm, end=to, report_dates=(report_date,))
    return m.report().where((F.col("from_date") == F.lit(frm)) & (F.col("to_date") == F.lit(to)))


def form101_report_deduped(spark: SparkSession, source_dir: str,
                           report_date=REPORT_DATE) -> DataFrame:
    """Form 101 counting each account once, through its latest overlapping version."""
    frm, to = report_period(report_date)
    m = marts_for(spark, source_dir, "form101-dedup")
    m.build(start=frm, end=to, report_dates=())
    cols = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    return form101(m.inputs.accounts, m.inputs.ledger, m.balances(), m.turnover(), report_date,
                   dedupe_versions=True, with_r_columns=False).select(
        *cols, *f101_amount_columns(with_r=False))


def form101_monthly_series(spark: SparkSession, source_dir: str, start=YEAR_START,
                           end=YEAR_END) -> DataFrame:
    """Form 101 for every month of a year, from marts built once over the whole year."""
    m = marts_for(spark, source_dir, "form101-series")
    firsts = [d for d in days_between(start, end + dt.timedelta(days=1)) if d.day == 1 and d > as_date(start)]
    m.build(start=start, end=end, report_dates=firsts)
    return m.report().select(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic",
        "balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total",
        "balance_in_rub", "balance_out_rub")


def _with_own_postings(spark: SparkSession, source_dir: str, label: str) -> tuple[Marts, Detail]:
    """Marts over a fresh warehouse that holds its own posting table, to which deliveries can be appended."""
    wh, d = Warehouse.fresh(spark, label), Detail(spark, source_dir)
    wh.create_detail_tables()
    wh.append("ds", "ft_posting_f", d.postings)
    return Marts(wh, Inputs(wh.read("ds", "ft_posting_f"), d.snapshots, d.accounts, d.rates, d.ledger)), d


def _append_late(m: Marts, late: DataFrame, start, end) -> None:
    """Append a late delivery and recompute the days of [start, end] that it touches."""
    m.wh.append("ds", "ft_posting_f", late)
    m.inputs.postings = m.wh.read("ds", "ft_posting_f")
    m.recompute_after_append([r.oper_date for r in late.select("oper_date").distinct().collect()], start, end)


def recompute_after_late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build January's marts, append the late posting delivery, recompute what it touches.

    Only the turnover days that received late rows are refilled. What changed is
    carried forward in the balances of its accounts; the result is January's balance mart.
    """
    m, d = _with_own_postings(spark, source_dir, "late")
    m.build(report_dates=())
    _append_late(m, d.late_postings, MONTH_START, MONTH_END)
    return _range(m.balances(), MONTH_START, MONTH_END)


def form101_restatement(spark: SparkSession, source_dir: str, start=MONTH_START, end=dt.date(2018, 2, 28),
                        report_dates=(REPORT_DATE, dt.date(2018, 3, 1))) -> DataFrame:
    """Rows of the published Form 101 that late postings change, with the total amounts before and after.

    The published report stays as it is; the restated one is written to a table of its own.
    """
    m, d = _with_own_postings(spark, source_dir, "restatement")
    m.build(start=start, end=end, report_dates=report_dates)
    _append_late(m, d.late_postings, start, end)
    m.wh.create_table("dm", F101_RESTATED, F101_SCHEMA, ("from_date", "to_date"))
    for r in report_dates:
        m.fill_form101(r, table=F101_RESTATED)
    return changed_rows(m.report(), m.wh.read("dm", F101_RESTATED))


def form101_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill Form 101, export it to one CSV file, and read the file back with the report's types."""
    from saldo.plans.report_io import export_report, read_report_csv
    m = marts_for(spark, source_dir, "export")
    m.build()
    path = m.wh.path("export", "dm_f101_round_f.csv")
    export_report(m.wh, path, m.audit)
    return read_report_csv(spark, path)


def form101_import_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export Form 101 and import the file twice into the copy table (created empty first)."""
    from saldo.plans.report_io import export_report, import_report
    from saldo.plans.warehouse import F101_COPY
    m = marts_for(spark, source_dir, "import")
    m.build()
    path = m.wh.path("export", "dm_f101_round_f.csv")
    export_report(m.wh, path, m.audit)
    import_report(m.wh, path, m.audit)
    import_report(m.wh, path, m.audit)
    return m.wh.read("dm", F101_COPY).select(*F101_SCHEMA.names)
