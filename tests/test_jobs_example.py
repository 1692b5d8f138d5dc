"""Jobs over a folder that holds the worked example, against answers worked out by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from saldo.plans import marts, reports
from saldo.plans.marts import Inputs, Marts
from saldo.plans.warehouse import Warehouse
from saldo.streaming.turnover import TurnoverSink
from saldo.streaming.watermark import WatermarkedSink
from tests import example as ex

D = dt.date
SEED, FIRST, LAST = D(2017, 12, 31), D(2018, 1, 1), D(2018, 1, 5)
TABLES = {"postings": "ft_posting_f", "snapshots": "ft_balance_f", "accounts": "md_account_d", "rates": "md_exchange_rate_d"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, frames = str(tmp_path_factory.mktemp("example")), ex.frames(spark)
    for name, table in TABLES.items():
        frames[name].coalesce(1).write.parquet(f"{path}/{table}.parquet")
    ledger = frames["ledger"].selectExpr("*", "cast(null as date) end_date", "'a' characteristic")
    ledger.coalesce(1).write.parquet(f"{path}/md_ledger_account_s.parquet")
    late = spark.createDataFrame([(D(2018, 1, 2), 1, 2, 10.0, 1.0), (D(2018, 5, 1), 1, 2, 10.0, 1.0)], ex.POSTINGS_DDL)
    late.coalesce(1).write.parquet(f"{path}/ft_posting_f_late.parquet")
    return path


def table(df, key, *values):
    """{key: values} of a result; amounts compare equal to whole numbers."""
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: tuple(r[v] for v in values) for r in df.collect()}


def test_turnover_roll_ups(spark, folder):
    daily = table(reports.ledger_daily_turnover(spark, folder), ["on_date", "ledger_account"], "accounts", "debet_rub", "credit_rub")
    assert daily[FIRST, "40702"] == (1, 0, 100) and daily[FIRST, "30102"] == (1, 100, 0)
    assert daily[D(2018, 1, 3), None] == (1, 40, 0)  # the account has no version that day
    top = table(reports.top_accounts_by_turnover(spark, folder), ["rank"], "account_rk", "turnover_rub")
    assert top == {1: (1, 325), 2: (3, 170), 3: (2, 161), 4: (4, 3)}
    check = table(reports.posting_double_entry_check(spark, folder), ["on_date"], "posting_count", "difference")
    assert check[FIRST] == (1, 0) and check[D(2018, 1, 2)] == (2, 63 - 240)
    pairs = table(reports.ledger_pair_flows_monthly(spark, folder), ["debet_ledger", "credit_ledger"], "postings", "debet_rub")
    assert pairs == {("30102", "40702"): (1, 100), ("30102", "30102"): (2, 61), ("45201", "40702"): (1, 3),
                     (None, "40702"): (1, 40), ("40702", "40702"): (1, 0)}


def test_balance_analyses(spark, folder):
    ends = table(reports.month_end_balances(spark, folder), ["on_date", "account_rk"], "balance_out", "balance_out_rub")
    assert len(ends) == 60 and ends[D(2018, 12, 31), 2] == (12, 541) and ends[D(2018, 1, 31), 5] == (None, None)
    exposure = table(reports.currency_exposure_daily(spark, folder), ["on_date", "currency_code"], "accounts", "balance_rub")
    assert [exposure[D(2018, 1, 31), c] for c in ("810", "840", "643")] == [(2, 1325), (2, 544), (1, -70)]
    negative = table(reports.negative_balance_days(spark, folder), ["on_date", "account_rk"], "balance_out")
    assert len(negative) == 28 and set(negative.values()) == {(-70,)}
    assert table(reports.balance_turnover_reconciliation(spark, folder), ["account_rk"], "expected", "actual") == {3: (530, -70)}
    found = table(reports.balance_snapshot_reconciliation(spark, folder), ["account_rk"], "computed", "delivered")
    assert found == {1: (1325, None), 2: (12, None), 3: (-70, None), 4: (3, None)}


def test_statements_and_revaluation(spark, folder):
    lines = reports.account_statements(spark, folder).collect()
    assert len(lines) == 2 * len(ex.POSTINGS)
    found = {(r.account_rk, r.on_date, r.side): (r.amount, r.counterparty_rk, r.counterparty_number, r.opening, r.closing) for r in lines}
    assert found[1, FIRST, "credit"] == (100, 2, "30102840000000000002", 1000, 1100)
    assert found[3, D(2018, 1, 3), "debit"] == (40, 1, "40702810000000000001", 560, None)
    revalued = table(reports.currency_revaluation_monthly(spark, folder), ["on_date", "currency_rk", "char_type"],
                     "accounts", "balance", "carried_rub", "revalued_rub", "difference")
    assert revalued[D(2018, 1, 31), 2, ex.ACT] == (1, 12, 541, 12, -529)


def test_scores_and_forecasts(spark, folder):
    scores = table(reports.posting_anomaly_scores(spark, folder), ["oper_date", "credit_account_rk", "debet_account_rk"], "rule_flags")
    assert scores[FIRST, 1, 2] == (0,)  # amounts differ, but so do the currencies
    assert scores[D(2018, 1, 3), 1, 3] == (1,) and scores[D(2018, 1, 4), 1, 1] == (2,)
    forecast = table(reports.account_balance_forecast(spark, folder), ["account_rk", "on_date"], "balance_out_forecast")
    assert len(forecast) == 4 * 14 and forecast[4, D(2018, 2, 1)][0] == pytest.approx(3)
    days = table(reports.daily_turnover_forecast(spark, folder), ["ledger_account", "on_date"], "forecast_rub")
    assert len(days) == 4 * 31  # three ledger accounts and the postings without one
    assert days["45201", D(2019, 1, 1)] == (Decimal("0.06666667"),)  # one turnover of 3 on 45 Tuesdays outside the last days of a month


def test_late_postings_restate_the_report(spark, folder):
    changed = table(marts.form101_restatement(spark, folder), ["from_date", "ledger_account"], "published_turn_cre", "restated_turn_cre")
    assert changed[FIRST, "40702"] == (325, 335) and (D(2018, 2, 1), "40702") in changed
    assert all(ledger in ("40702", "30102") for _, ledger in changed)


@pytest.fixture
def small(spark, tmp_path, request):
    name = f"t_{abs(hash(request.node.name))}"
    wh = Warehouse(spark, str(tmp_path / "wh"), name)
    wh.create_layers()
    f = ex.frames(spark)
    m = Marts(wh, Inputs(f["postings"], f["snapshots"], f["accounts"], f["rates"], f["ledger"]))
    m.seed(SEED, audited=False)
    return m


def rows(df):
    return sorted(df.collect(), key=str)


def test_a_run_stopped_anywhere_is_finished(small, monkeypatch):
    small.fill_turnover(FIRST, LAST)
    small.fill_balances(FIRST, LAST)
    turnover, balances = rows(small.turnover()), rows(small.balances())

    def stop(*_):
        raise RuntimeError("stopped for the test")

    for job in (small.fill_turnover, small.fill_balances):  # a second run stops before it wrote anything
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(small.wh, "replace_slices", stop)
            job(FIRST, LAST)
        small.wh.drop_slices("dm", "dm_account_balance_f", [{"on_date": LAST}])
        small.resume(FIRST, LAST)
        assert rows(small.turnover()) == turnover and rows(small.balances()) == balances
    # Turnover was written anew, but the run stopped before the balances that build on it.
    small.fill_turnover(FIRST, FIRST, postings=small.inputs.postings.limit(0))
    small.resume(FIRST, LAST)
    assert {r.balance_out for r in small.balances().where("account_rk = 1 and on_date = '2018-01-05'").collect()} == {1225}


def test_a_replayed_micro_batch_changes_nothing(small, monkeypatch):
    posts = small.inputs.postings
    sink = TurnoverSink(small, (FIRST, LAST))
    sink(posts.where("oper_date > '2018-01-02'"), 0)
    assert small.balances().where("on_date = '2018-01-01' and account_rk = 1").first().balance_out == 1000
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        def stop(*_):
            raise RuntimeError("stopped for the test")
        patch.setattr(small, "refill_turnover", stop)
        sink(posts.where("oper_date <= '2018-01-02'"), 1)
    sink(posts.where("oper_date <= '2018-01-02'"), 1)
    streamed = rows(small.turnover()), rows(small.balances())
    small.fill_turnover(FIRST, LAST)
    small.fill_balances(FIRST, LAST)
    assert streamed == (rows(small.turnover()), rows(small.balances()))


def test_every_streamed_posting_is_closed_open_or_set_aside(spark, small):
    batches = [[(D(2018, 1, day), 1, 2, 1.0, 1.0) for day in (1, 2, 3, 6)], [(D(2018, 1, day), 1, 2, 1.0, 1.0) for day in (2, 3, 9)]]
    sink = WatermarkedSink(small, delay_days=3)
    for number, batch in enumerate(batches):
        sink(spark.createDataFrame(batch, ex.POSTINGS_DDL), number)
    found = table(sink.outcome().where("account_rk = 1"), ["on_date"], "credit_amount", "late_sides")
    # The 3rd was still open when its second posting came; the 6th and the 9th are open.
    assert found == {D(2018, 1, 1): (1, 0), D(2018, 1, 2): (1, 1), D(2018, 1, 3): (2, 0)}
    assert sink.landing.postings().count() + sink.late.postings().count() == 7


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
