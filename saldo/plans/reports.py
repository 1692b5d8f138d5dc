"""Checks and analyses over one folder of detail tables.

Each function takes (spark, folder of detail tables) and returns a
DataFrame. Turnover and balances are computed as the mart jobs do, but as part
of the same plan: nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import month_end, month_starts
from saldo.operators import analytics, graph, quality, sketches
from saldo.operators.balances import account_balances, opening_balance
from saldo.operators.periods import balance_periods, balance_steps, on_days
from saldo.operators.temporal import rate_calendar, valid_on
from saldo.operators.turnover import account_turnover, fail_if
from saldo.plans.marts import MONTH_END, MONTH_START, SEED_DATE, YEAR_END, YEAR_START
from saldo.schemas import DETAIL_SPECS
from saldo.sources.tables import Detail


# -- extract and reference-data checks ----------------------------------------

def extract_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract, column and rule: rows breaking the detail tables' not-null and length rules."""
    d = Detail(spark, source_dir)
    out = None
    for spec in DETAIL_SPECS:
        v = quality.violations(d.raw(spec.name), spec)
        out = v if out is None else out.unionByName(v)
    return out


def account_type_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions typed neither Cyrillic asset nor Cyrillic liability."""
    return quality.type_anomalies(Detail(spark, source_dir).accounts)


def ledger_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-order ledger keys under which several second-order accounts collide."""
    return quality.ledger_key_collisions(Detail(spark, source_dir).raw("md_ledger_account_s"))


def duplicate_posting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting lines delivered more than once, identical in every column."""
    return quality.duplicate_lines(Detail(spark, source_dir).postings)


def unmapped_ledger_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-number prefixes missing from the chart of ledger accounts."""
    d = Detail(spark, source_dir)
    return quality.unmapped_prefixes(d.accounts, d.ledger)


def snapshot_currency_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose balance snapshots disagree on the currency."""
    return quality.snapshot_currency_conflicts(Detail(spark, source_dir).snapshots)


def overlapping_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one account sharing a valid day."""
    return quality.overlapping_account_versions(Detail(spark, source_dir).accounts)


def overlapping_rate_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of rate versions of one currency sharing a day."""
    return quality.overlapping_rate_versions(Detail(spark, source_dir).rates)


def exchange_rate_coverage_gaps(spark: SparkSession, source_dir: str,
                                start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Days on which a currency with rates has none in force."""
    return quality.rate_coverage_gaps(Detail(spark, source_dir).rates, start, end)


def daily_rate_calendar(spark: SparkSession, source_dir: str,
                        start=YEAR_START, end=YEAR_END) -> DataFrame:
    """The rate in force for each currency and day of the year, or NULL."""
    rates = Detail(spark, source_dir).rates
    cal = rate_calendar(rates, rates, start, end)
    cal = fail_if(cal, F.coalesce(F.col("matches"), F.lit(0)) > 1,
                  "two exchange-rate rows match one day")
    return cal.select("on_date", "currency_rk", "reduced_cource")


def accounts_as_of_date(spark: SparkSession, source_dir: str,
                        day=dt.date(2018, 6, 30)) -> DataFrame:
    """Every loaded account version valid on a day."""
    acc = Detail(spark, source_dir).accounts
    return acc.where(valid_on(day)).select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number",
        "char_type", "currency_rk", "currency_code")


def postings_out_of_window(spark: SparkSession, source_dir: str,
                           start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Postings dated outside the year the marts cover, per day."""
    return quality.postings_out_of_window(Detail(spark, source_dir).postings, start, end)


def postings_outside_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting sides whose account has no valid version on the posting day."""
    d = Detail(spark, source_dir)
    return quality.sides_outside_validity(d.postings, d.accounts)


def dormant_accounts(spark: SparkSession, source_dir: str, start=MONTH_START,
                     end=MONTH_END) -> DataFrame:
    """Accounts valid at month end with no posting on either side in the month."""
    d = Detail(spark, source_dir)
    return analytics.dormant_accounts(d.accounts, d.postings, start, end)


def ledger_pair_flows_monthly(spark: SparkSession, source_dir: str, start=YEAR_START,
                              end=YEAR_END) -> DataFrame:
    """Monthly count and rouble value of postings between debit and credit ledger accounts."""
    d = Detail(spark, source_dir)
    return analytics.ledger_pair_flows(d.postings, d.accounts, d.snapshots, d.rates, start, end)


# -- analyses of turnover and balances -------------------------------------------

def _turnover(d: Detail, start, end) -> DataFrame:
    return account_turnover(d.postings, d.snapshots, d.rates, start, end)


def _seed(d: Detail) -> DataFrame:
    return opening_balance(d.snapshots, d.rates, SEED_DATE)


def _balances(d: Detail, start, end) -> DataFrame:
    return account_balances(d.accounts, _turnover(d, start, end), _seed(d), start, end)


def _steps(d: Detail, start, end) -> DataFrame:
    return balance_steps(d.accounts, _turnover(d, start, end), _seed(d), start, end)


def ledger_daily_turnover(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Daily rouble turnover rolled up by second-order ledger account."""
    d = Detail(spark, source_dir)
    return analytics.ledger_daily_turnover(_turnover(d, start, end), d.accounts)


def currency_exposure_daily(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Daily rouble balances summed by account currency code."""
    d = Detail(spark, source_dir)
    return analytics.currency_exposure(_steps(d, start, end), d.accounts)


def negative_balance_days(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Account-days with a negative closing balance in own currency."""
    d = Detail(spark, source_dir)
    return analytics.negative_balance_days(_steps(d, start, end), d.accounts)


def balance_turnover_reconciliation(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Accounts whose month-end balance is not opening balance plus signed month turnover."""
    d = Detail(spark, source_dir)
    return analytics.turnover_reconciliation(_seed(d), _turnover(d, start, end), on_days(_steps(d, start, end), [end]), d.accounts, start, end)


def posting_double_entry_check(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Per day: total rouble debit vs credit turnover, and the posting count."""
    d = Detail(spark, source_dir)
    return analytics.double_entry_check(_turnover(d, start, end), d.postings, start, end)


def top_accounts_by_turnover(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """The ten accounts with the largest rouble turnover in each month of the year."""
    return analytics.top_accounts_by_month(_turnover(Detail(spark, source_dir), start, end))


def account_balance_periods(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Every account's balance history of a year as periods of unchanged balance."""
    d = Detail(spark, source_dir)
    return balance_periods(d.accounts, _turnover(d, start, end), _seed(d), start, end)


def month_end_balances(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Balances on each month end of the year."""
    return on_days(account_balance_periods(spark, source_dir, start, end), [month_end(d) for d in month_starts(start, end)])


def balance_snapshot_reconciliation(spark: SparkSession, source_dir: str,
                                    day=dt.date(2018, 6, 30)) -> DataFrame:
    """Computed balances on a later day vs the snapshots delivered for it."""
    d = Detail(spark, source_dir)
    return analytics.snapshot_reconciliation(on_days(_steps(d, YEAR_START, day), [day]), d.snapshots, day)


def account_statements(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Statement lines of all accounts for a month, with counterparties and the day's balances."""
    d = Detail(spark, source_dir)
    # A posting day begins a new period, so its balances are those of the last day before it and of its first day.
    edges = _steps(d, start, end).withColumn("on_date", F.explode(F.array_distinct(F.array("from_date", "to_date"))))
    return analytics.account_statements(d.postings, d.accounts, _seed(d).unionByName(edges.drop("from_date", "to_date")), start, end)


def currency_revaluation_monthly(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Month-end rouble balances beside own-currency balances at the rate of the day."""
    d = Detail(spark, source_dir)
    return analytics.currency_revaluation(month_end_balances(spark, source_dir, start, end), d.accounts, d.snapshots, d.rates, start, end)


# -- approximate summaries and graph analyses --------------------------------

def approx_distinct_accounts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct accounts posted to on each day."""
    return sketches.approx_distinct_accounts_per_day(Detail(spark, source_dir).postings)


def posting_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of debit amounts per month of the year."""
    return sketches.amount_quantiles_by_month(Detail(spark, source_dir).postings, YEAR_START, YEAR_END)


def heavy_hitter_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts on at least one percent of all posting sides."""
    return sketches.heavy_hitters(Detail(spark, source_dir).postings)


def sampled_posting_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded one-in-a-thousand Bernoulli sample of posting lines."""
    return sketches.sample_postings(Detail(spark, source_dir).postings)


def money_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the account graph formed by postings."""
    return graph.connected_components(Detail(spark, source_dir).postings)


def account_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of accounts over credit-to-debit posting flow."""
    return graph.page_rank(Detail(spark, source_dir).postings)


# -- scores, forecasts and segments ------------------------------------------

def posting_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each posting line for how unusual it is against its accounts' history."""
    from saldo.operators.modeling import posting_anomaly_scores as score
    d = Detail(spark, source_dir)
    return score(d.postings, d.accounts)


def account_balance_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 14) -> DataFrame:
    """Linear-trend forecast of each account's balance for the two weeks after January."""
    from saldo.operators.modeling import balance_forecast
    balances = _balances(Detail(spark, source_dir), MONTH_START, MONTH_END)
    return balance_forecast(balances, MONTH_START, MONTH_END, horizon_days)


def account_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means segments of accounts by posting volume, frequency, weekday and side mix."""
    from saldo.operators.modeling import behaviour_clusters
    d = Detail(spark, source_dir)
    return behaviour_clusters(d.postings, d.accounts)


def daily_turnover_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's daily rouble turnover per ledger account, from a year of turnover."""
    from saldo.operators.modeling import ledger_turnover_forecast
    d = Detail(spark, source_dir)
    return ledger_turnover_forecast(_turnover(d, YEAR_START, YEAR_END), d.accounts, YEAR_END,
                                    dt.date(2019, 1, 1), dt.date(2019, 1, 31), YEAR_START)
