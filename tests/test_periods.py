"""Periods of balances and account versions against day-by-day results. All rows are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators.balances import account_balances
from saldo.operators.periods import OPEN_END, balance_periods, on_days, versions_from_lists
from saldo.plans.warehouse import BALANCE, Warehouse
from saldo.session import session_conf
from tests import example as ex

D = dt.date
START, END = D(2018, 1, 1), D(2018, 1, 20)
TURNOVER = ("on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
            "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
day = lambda n: START + dt.timedelta(days=n)


def random_history(rng):
    """Versions with gaps and changes of type, postings on and off them, and opening balances."""
    accounts, turnover, previous = [], [], []
    for rk in range(60):
        at = rng.randint(-4, 6)
        while at < 22:
            until = at + rng.randint(0, 9)
            end = None if rng.random() < 0.05 else day(until)
            accounts.append((day(at), end, rk, "1", rng.choice([ex.ACT, ex.ACT, ex.PAS, ex.LAT, None]), 1, "810"))
            at = until + 1 + rng.choice([0, 0, 2])
        for n in rng.sample(range(-2, 24), rng.randint(0, 9)):
            turnover.append((day(n), rk, *(Decimal(rng.choice([0, 0, 3, 7])) for _ in range(4))))
        if rng.random() < 0.7:
            previous.append((rk, rng.choice([None, Decimal(5)]), Decimal(9)))
    return accounts, turnover, previous


def test_periods_written_out_are_the_daily_balances(spark):
    accounts, turnover, previous = random_history(random.Random(8))
    a, t = spark.createDataFrame(accounts, ex.ACCOUNTS_DDL), spark.createDataFrame(turnover, TURNOVER)
    p = spark.createDataFrame(previous, "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    periods = balance_periods(a, t, p, START, END).cache()
    days = [day(n) for n in range(20)]
    got = sorted(on_days(periods, days).select("on_date", "account_rk", "balance_out", "balance_out_rub").collect())
    want = sorted(account_balances(a, t, p, START, END).collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in want] and len(want) > 500
    rows = sorted(periods.collect(), key=lambda r: (r.account_rk, r.from_date))
    for r, following in zip(rows, rows[1:], strict=False):
        if r.account_rk == following.account_rk and r.to_date + dt.timedelta(days=1) == following.from_date:
            assert (r.balance_out, r.balance_out_rub) != (following.balance_out, following.balance_out_rub)


def test_days_are_made_after_balances_are_computed(spark):
    """So sorted and shuffled rows follow the postings, not accounts times days."""
    accounts, turnover, _ = random_history(random.Random(8))
    a, t = spark.createDataFrame(accounts, ex.ACCOUNTS_DDL), spark.createDataFrame(turnover, TURNOVER)
    plan = account_balances(a, t, None, START, END)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Window") < plan.index("Aggregate")


def test_slices_of_days_from_periods(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), "periods_by_day")
    wh.create_layers()
    wh.create_marts()
    year = [D(2018, 1, 1) + dt.timedelta(days=n) for n in range(365)]
    rows = [(rk, year[at], year[min(at + 36, 364)], Decimal(at), Decimal(rk)) for rk in range(3) for at in range(rk, 365, 37)]
    periods = spark.createDataFrame(rows, "account_rk bigint, from_date date, to_date date, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    written = wh.replace_slices("dm", BALANCE, periods, [{"on_date": d} for d in year])
    found = {(r.on_date, r.account_rk): r.balance_out for r in wh.read("dm", BALANCE).collect()}
    assert found == {(d, rk): at for rk, first, last, at, _ in rows for d in year if first <= d <= last}
    assert len(written) == 365 and wh.read("dm", BALANCE).count() == len(found)


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    """What a task sums up before the shuffle is held in memory, so no task may read a large file whole."""
    wh = Warehouse(spark, str(tmp_path / "wh"), "bounded_reads")
    wh.create_layers()
    wh.create_marts()
    facts = str(tmp_path / "facts")
    spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("rk")).write.option("parquet.block.size", 1 << 20).parquet(facts)
    with session_conf(spark, **{"spark.sql.files.minPartitionNum": "1"}):  # as if every core had this much to read
        rows = spark.read.parquet(facts).groupBy(F.spark_partition_id().cast("long").alias("account_rk")).agg(F.count("rk").alias("n"))
        n = F.col("n").cast("decimal(23,8)")
        wh.replace_slices("dm", BALANCE, rows.select(F.lit(START).alias("on_date"), "account_rk", n.alias("balance_out"), n.alias("balance_out_rub")), [{"on_date": START}])
    read = [int(r.balance_out) for r in wh.read("dm", BALANCE).collect()]
    assert sum(read) == 3_000_000 and max(read) < 2_500_000


def test_overlapping_versions_fail(spark):
    rows = [(day(0), day(5), 1, "1", ex.ACT, 1, "810"), (day(5), day(9), 1, "1", ex.ACT, 1, "810")]
    none = spark.createDataFrame([], TURNOVER)
    seeds = spark.createDataFrame([], "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    with pytest.raises(Exception, match="two versions valid on one day"):
        balance_periods(spark.createDataFrame(rows, ex.ACCOUNTS_DDL), none, seeds, START, END).collect()


LIST = "list_date date, account_rk bigint, account_number string, char_type string"


def test_lists_taken_one_at_a_time_or_all_at_once_give_the_same_versions(spark):
    rng = random.Random(9)
    rows = [(day(n), rk, rng.choice(["1", "1", "1", "1 ", None]), rng.choice(["a", "a", "a", "b"])) for n in range(8) for rk in range(12) if rng.random() < 0.85]
    lists = spark.createDataFrame(rows, LIST)
    whole = sorted(versions_from_lists(lists).collect(), key=str)
    known = versions_from_lists(lists.where(F.col("list_date") <= day(2)))
    for first, last in ((3, 3), (4, 7)):
        known = versions_from_lists(lists.where(F.col("list_date").between(day(first), day(last))), known, day(first - 1)).checkpoint()
    assert sorted(known.collect(), key=str) == whole
    written_out = {(day(n), v.account_rk, v.account_number, v.char_type) for v in whole for n in range(8)
                   if v.data_actual_date <= day(n) <= v.data_actual_end_date}
    assert written_out == set(rows) and {v.data_actual_end_date == OPEN_END for v in whole} == {True, False}


def test_an_account_listed_twice_fails(spark):
    with pytest.raises(Exception, match="share a day"):
        versions_from_lists(spark.createDataFrame([(START, 1, "1", "a"), (START, 1, "2", "a")], LIST)).collect()
