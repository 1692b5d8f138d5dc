"""Laws of the marts: range = chained days, partition independence, bucket sums, failures."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from saldo.operators.balances import account_balances, opening_balance
from saldo.operators.form101 import form101
from saldo.operators.turnover import account_turnover
from saldo.sources.tables import Detail

D = dt.date


@pytest.fixture(scope="module")
def detail(spark, sf001):
    return Detail(spark, sf001)


def test_turnover_range_is_union_of_days(detail):
    d = detail
    rng = account_turnover(d.postings, d.snapshots, d.rates, D(2018, 1, 1), D(2018, 1, 10))
    days = None
    for i in range(1, 11):
        one = account_turnover(d.postings, d.snapshots, d.rates, D(2018, 1, i), D(2018, 1, i))
        days = one if days is None else days.unionByName(one)
    assert rng.exceptAll(days).count() == 0 and days.exceptAll(rng).count() == 0


def test_turnover_ignores_partitioning(detail):
    d = detail
    a = account_turnover(d.postings, d.snapshots, d.rates, D(2018, 1, 1), D(2018, 1, 31))
    b = account_turnover(d.postings.repartition(13), d.snapshots.repartition(3), d.rates,
                         D(2018, 1, 1), D(2018, 1, 31))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_balance_range_equals_chained_days(detail):
    d = detail
    seed = opening_balance(d.snapshots, d.rates, D(2017, 12, 31))
    turn = account_turnover(d.postings, d.snapshots, d.rates, D(2018, 1, 1), D(2018, 1, 6))
    rng = account_balances(d.accounts, turn, seed, D(2018, 1, 1), D(2018, 1, 6))
    prev, chained = seed, None
    for i in range(1, 7):
        day = account_balances(d.accounts, turn, prev, D(2018, 1, i), D(2018, 1, i)).checkpoint()
        chained = day if chained is None else chained.unionByName(day)
        prev = day
    assert rng.exceptAll(chained).count() == 0 and chained.exceptAll(rng).count() == 0


def test_form101_buckets_add_up(detail):
    d = detail
    seed = opening_balance(d.snapshots, d.rates, D(2017, 12, 31))
    turn = account_turnover(d.postings, d.snapshots, d.rates, D(2018, 1, 1), D(2018, 1, 31))
    bal = seed.unionByName(account_balances(d.accounts, turn, seed, D(2018, 1, 1), D(2018, 1, 31)))
    acc = d.accounts.where(F.col("currency_code").isNotNull())
    rep = form101(acc, d.ledger, bal, turn, D(2018, 2, 1))
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        assert rep.where(F.col(f"{m}_rub") + F.col(f"{m}_val") != F.col(f"{m}_total")).count() == 0


def test_turnover_fails_on_conflicting_snapshot_currency(spark, data_dir):
    d = Detail(spark, os.path.join(data_dir, "odd"))
    with pytest.raises(Exception, match="more than one currency"):
        account_turnover(d.postings, d.snapshots, d.rates, D(2017, 12, 1), D(2019, 1, 31)).collect()


def test_non_numeric_prefix_fails_form101(spark):
    from tests import example as ex
    f = ex.frames(spark)
    bad = f["accounts"].withColumn("account_number", F.lit("ABCDE000000000000000"))
    seed = opening_balance(f["snapshots"], f["rates"], D(2017, 12, 31))
    turn = account_turnover(f["postings"], f["snapshots"], f["rates"], D(2018, 1, 1), D(2018, 1, 31))
    with pytest.raises(Exception, match="non-numeric"):
        form101(bad, f["ledger"], seed, turn, D(2018, 2, 1)).collect()


def test_two_valid_versions_fail_balances(spark):
    from tests import example as ex
    f = ex.frames(spark)
    dup = f["accounts"].unionByName(f["accounts"].where("account_rk = 1").withColumn(
        "data_actual_date", F.lit(D(2017, 6, 1))))
    turn = account_turnover(f["postings"], f["snapshots"], f["rates"], D(2018, 1, 1), D(2018, 1, 3))
    with pytest.raises(Exception, match="two versions"):
        account_balances(dup, turn, None, D(2018, 1, 1), D(2018, 1, 3)).collect()
