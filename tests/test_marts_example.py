import datetime as dt
import random
from decimal import Decimal

import pytest

from saldo.operators.balances import account_balances, corrected_balances, opening_balance
from saldo.operators.form101 import form101
from saldo.operators.turnover import account_turnover, turnover_change
from saldo.schemas import TURNOVER_SCHEMA
from tests import example as ex

D = dt.date


def _dec(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.00000001"))


@pytest.fixture(scope="module")
def marts(spark):
    f = ex.frames(spark)
    seed = opening_balance(f["snapshots"], f["rates"], D(2017, 12, 31))
    turn = account_turnover(f["postings"], f["snapshots"], f["rates"], D(2018, 1, 1), D(2018, 1, 31))
    bal = account_balances(f["accounts"], turn, seed, D(2018, 1, 1), D(2018, 1, 31))
    return f, seed, turn, bal


def test_turnover_matches_example(marts):
    _, _, turn, _ = marts
    got = sorted(tuple(r) for r in turn.collect())
    want = sorted((d, a, *[_dec(v) for v in vals]) for d, a, *vals in ex.EXPECTED_TURNOVER)
    assert got == want


def test_seed_matches_example(marts):
    _, seed, _, _ = marts
    got = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in seed.collect()}
    assert got == {1: (_dec(1000), _dec(1000)), 2: (_dec(10), _dec(500)),
                   3: (_dec(500), _dec(500)), 5: (_dec(70), _dec(70))}


def test_balances_match_example(marts):
    _, _, _, bal = marts
    rows = bal.collect()
    assert len(rows) == 153
    got = {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub) for r in rows}
    for acc in range(1, 6):
        for day in range(1, 32):
            d = D(2018, 1, day)
            want = ex.expected_balance(acc, d)
            if want == "none":
                assert (acc, d) not in got
            else:
                assert got[(acc, d)] == (_dec(want[0]), _dec(want[1])), (acc, d)


def test_form101_matches_example(marts):
    f, seed, turn, bal = marts
    allbal = seed.unionByName(bal)
    rep = form101(f["accounts"], f["ledger"], allbal, turn, D(2018, 2, 1))
    got = {(r.chapter, r.ledger_account, r.characteristic): r for r in rep.collect()}
    assert len(got) == 4
    r = got[(ex.ACT, "30102", ex.ACT)]
    assert (r.balance_in_rub, r.balance_in_val, r.balance_in_total) == (_dec(1000), _dec(500), _dec(1500))
    assert (r.turn_deb_rub, r.turn_deb_val, r.turn_deb_total) == (_dec(200), _dec(101), _dec(301))
    assert (r.turn_cre_rub, r.turn_cre_val, r.turn_cre_total) == (_dec(140), _dec(60), _dec(200))
    assert (r.balance_out_rub, r.balance_out_val, r.balance_out_total) == (_dec(-140), _dec(541), _dec(401))
    assert r.r_balance_in_rub is None and r.from_date == D(2018, 1, 1) and r.to_date == D(2018, 1, 31)
    p = got[(ex.ACT, "40702", ex.PAS)]
    assert (p.balance_in_total, p.turn_cre_total, p.balance_out_total) == (_dec(1000), _dec(325), _dec(1325))
    lat = got[(ex.ACT, "40702", ex.LAT)]
    assert (lat.balance_in_rub, lat.balance_out_total) == (_dec(70), _dec(0))
    n = got[(None, "45201", ex.ACT)]
    assert (n.turn_deb_val, n.turn_deb_total, n.balance_out_val) == (_dec(3), _dec(3), _dec(3))


def test_form101_deduped_example(marts):
    f, seed, turn, bal = marts
    rep = form101(f["accounts"], f["ledger"], seed.unionByName(bal), turn, D(2018, 2, 1),
                  dedupe_versions=True)
    r = {(x.chapter, x.ledger_account, x.characteristic): x for x in rep.collect()}[(ex.ACT, "30102", ex.ACT)]
    assert (r.balance_in_rub, r.balance_in_val, r.balance_in_total) == (_dec(500), _dec(500), _dec(1000))
    assert (r.turn_deb_rub, r.turn_deb_total, r.turn_cre_total) == (_dec(100), _dec(201), _dec(130))
    assert r.balance_out_total == _dec(471)


def test_reversed_range_is_empty(marts, spark):
    f, seed, _, _ = marts
    assert account_turnover(f["postings"], f["snapshots"], f["rates"], D(2018, 1, 5), D(2018, 1, 4)).count() == 0
    assert account_balances(f["accounts"], f["postings"].limit(0).selectExpr(
        "oper_date as on_date", "credit_account_rk as account_rk",
        "cast(0 as decimal(23,8)) credit_amount", "cast(0 as decimal(23,8)) credit_amount_rub",
        "cast(0 as decimal(23,8)) debet_amount", "cast(0 as decimal(23,8)) debet_amount_rub"),
        seed, D(2018, 1, 5), D(2018, 1, 4)).count() == 0


def test_carried_changes_equal_a_full_run_over_gaps_and_type_changes(spark):
    rng, first = random.Random(4), dt.date(2018, 1, 1)
    day = lambda n: first + dt.timedelta(days=n)
    versions, before, after = [], [], []
    for account in range(40):
        at = rng.randrange(4)
        while at < 20:
            to = at + rng.randrange(6)
            versions.append((day(at), day(to), account, "", rng.choice([ex.ACT, ex.PAS, ex.PAS, None]), 1, "643"))
            at = to + 1 + rng.choice([0, 0, 3])
        for n in range(20):
            row = lambda: (day(n), account, *(Decimal(rng.randrange(1, 10**6)) / 100 for _ in range(4)))
            same = row()
            kept, new = rng.choice([(None, None), (same, same), (same, same), (None, row()), (same, None), (same, row())])
            before += [kept] if kept else []
            after += [new] if new and account % 2 else [kept] if kept else []
    accounts = spark.createDataFrame(versions, ex.ACCOUNTS_DDL)
    old, new = (spark.createDataFrame(r, TURNOVER_SCHEMA) for r in (before, after))
    seeds = spark.createDataFrame([(a, Decimal(a), Decimal(2 * a)) for a in range(40)], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    balances = lambda turnover: account_balances(accounts, turnover, seeds, day(0), day(19))
    change = turnover_change(old, new)
    assert {r.account_rk % 2 for r in change.collect()} == {1}
    found = corrected_balances(balances(old), accounts, change, day(0), day(19))
    assert sorted(found.collect(), key=str) == sorted(balances(new).collect(), key=str)
