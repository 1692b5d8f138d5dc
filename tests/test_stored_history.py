"""Deliveries, day summaries and published reports over the worked example. All rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from saldo.operators.balances import account_balances, opening_balance
from saldo.operators.form101 import form101
from saldo.operators.turnover import account_turnover
from saldo.plans.activity import Activity
from saldo.plans.marts import Inputs
from saldo.plans.publication import REPORT_ROW, TOTALS, Publications
from saldo.plans.warehouse import Warehouse
from tests import example as ex

D = dt.date
HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"


@pytest.fixture
def wh(spark, tmp_path, request):
    wh = Warehouse(spark, str(tmp_path / "wh"), f"h_{abs(hash(request.node.name))}")
    wh.create_layers()
    return wh


def test_trailing_activity_is_close_to_the_postings(spark, wh):
    rng = random.Random(3)
    first = D(2018, 1, 1)
    rows = [(first + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9, 9, 30])), rng.randint(1, 900), rng.randint(1, 4000), 1.0,
             rng.choice([None, -5.0, rng.gauss(100, 50)])) for _ in range(9000)]
    activity = Activity(wh)
    activity.refresh(spark.createDataFrame(rows[:6000], ex.POSTINGS_DDL))
    changed = sorted({r[0] for r in rows[6000:]})
    activity.refresh(spark.createDataFrame(rows, ex.POSTINGS_DDL), changed)  # days that got more postings
    out = {r.on_date: r for r in activity.trailing(first, first + dt.timedelta(days=45), 7).collect()}
    assert len(out) == 46
    for day, r in out.items():
        inside = [p for p in rows if 0 <= (day - p[0]).days < 7]
        accounts, amounts = {a for p in inside for a in p[1:3]}, [p[4] for p in inside if p[4] is not None]
        assert r.accounts == pytest.approx(len(accounts), rel=0.06)
        if not amounts:
            assert r.accounts == 0 and r.p50 is None and r.p99 is None
            continue
        for value, low, high in ((r.p50, 0.49, 0.51), (r.p99, 0.985, 0.995)):
            assert value in amounts and sum(a < value for a in amounts) <= high * len(amounts) and sum(a <= value for a in amounts) >= low * len(amounts)


def test_publications_made_together_equal_single_ones(spark, tmp_path):
    f = ex.frames(spark)
    # Amounts and rates whose rouble values are rounded: two arrivals of one day do not add up to its rounded sum.
    feed = spark.createDataFrame([(D(2018, 1 + i % 3, 5), p[0], *p[1:3], p[3] + i / 3, (p[4] or 0) + i / 7) for p in ex.POSTINGS for i in range(6)],
                                 f"arrived_on date, {ex.POSTINGS_DDL}")
    inputs = Inputs(feed, f["snapshots"], f["accounts"], f["rates"], f["ledger"])
    days, found = [D(2018, 2, 1), D(2018, 3, 1), D(2018, 4, 1)], []
    for name in ("single", "together"):
        wh = Warehouse(spark, str(tmp_path / name), f"h_{name}")
        wh.create_layers()
        publications = Publications(wh, inputs)
        if name == "together":
            publications.publish_all({day: days[:number] for number, day in enumerate(days, 1)})
        else:
            for number, day in enumerate(days, 1):
                publications.publish(day, days[:number], days[number - 2] if number > 1 else None)
        found.append(sorted(map(str, publications.history().collect())))
    assert found[0] == found[1] and len(found[0]) > len(set(r.split("known_from")[0] for r in found[0]))


def test_published_reports_can_be_asked_for_by_day(spark, wh):
    f = ex.frames(spark)
    arrivals = {0: D(2018, 1, 1), 1: D(2018, 1, 2), 2: D(2018, 2, 10), 3: D(2018, 1, 3), 4: D(2018, 3, 1), 5: D(2018, 1, 4)}
    feed = spark.createDataFrame([(arrivals[i], *p) for i, p in enumerate(ex.POSTINGS)], f"arrived_on date, {ex.POSTINGS_DDL}")
    ledger = f["ledger"]
    publications = Publications(wh, Inputs(feed, f["snapshots"], f["accounts"], f["rates"], ledger))
    days, before = [D(2018, 2, 1), D(2018, 3, 1), D(2018, 4, 1)], None
    seed = opening_balance(f["snapshots"], f["rates"], D(2017, 12, 31))
    for number, day in enumerate(days, 1):
        for _ in range(number):  # repeating a publication changes nothing
            publications.publish(day, days[:number], before)
        before = day
    for number, day in enumerate(days, 1):
        turnover = account_turnover(feed.where(F.col("arrived_on") < day), f["snapshots"], f["rates"], D(2018, 1, 1), D(2018, 3, 31))
        balances = seed.unionByName(account_balances(f["accounts"], turnover, seed, D(2018, 1, 1), D(2018, 3, 31)))
        want = [tuple(r) for date in days[:number] for r in form101(f["accounts"], ledger, balances, turnover, date).select(*REPORT_ROW, *TOTALS).collect()]
        known = publications.as_known_on(day + dt.timedelta(days=5)).select(*REPORT_ROW, *TOTALS).collect()
        assert sorted(map(str, map(tuple, known))) == sorted(map(str, want))
    assert publications.history().where("known_to is not null").count() >= 2
