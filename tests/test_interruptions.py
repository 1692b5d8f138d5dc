"""Loads, seeds and streams that stop part-way, on the worked example. All rows are made up for the test."""

import datetime as dt

import pytest
from saldo.plans.marts import Inputs, Marts
from saldo.plans.warehouse import Warehouse
from saldo.streaming.turnover import run_turnover_stream
from saldo.streaming.watermark import run_watermarked_stream
from tests import example as ex

SEED, FIRST, LAST = dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 1, 5)


def stop(*_, **__):
    raise RuntimeError("stopped for the test")


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture
def wh(spark, tmp_path, request):
    wh = Warehouse(spark, str(tmp_path / "wh"), f"i_{abs(hash(request.node.name))}")
    wh.create_layers()
    return wh


@pytest.fixture
def m(spark, wh):
    f = ex.frames(spark)
    return Marts(wh, Inputs(f["postings"], f["snapshots"], f["accounts"], f["rates"], f["ledger"]))


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_late_postings_are_carried_forward_and_a_stop_is_repaired(spark, m, monkeypatch):
    late = spark.createDataFrame([(dt.date(2018, 1, 2), 3, 2, 120.0, 2.0), (dt.date(2018, 1, 4), 5, 4, 9.0, 1.0)], ex.POSTINGS_DDL)
    days = [dt.date(2018, 1, 2), dt.date(2018, 1, 4)]
    m.build(SEED, FIRST, LAST, ())
    old, m.inputs.postings = m.inputs.postings, m.inputs.postings.unionByName(late)
    m.build(SEED, FIRST, LAST, ())
    expected = rows(m.balances())

    m.inputs.postings = old
    m.build(SEED, FIRST, LAST, ())
    assert rows(m.balances()) != expected
    m.inputs.postings = m.inputs.postings.unionByName(late)
    with monkeypatch.context() as patch:
        patch.setattr(m, "fill_balances", stop)  # not needed: the difference is enough
        m.recompute_after_append(days, FIRST, LAST)
    assert rows(m.balances()) == expected

    m.inputs.postings = old
    m.build(SEED, FIRST, LAST, ())
    m.inputs.postings = old.unionByName(late)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr("saldo.plans.marts.corrected_balances", stop)
        m.recompute_after_append(days, FIRST, LAST)
    m.resume(FIRST, LAST)
    assert rows(m.balances()) == expected


def test_a_run_stopped_in_its_seed_is_finished(m, monkeypatch):
    def build():
        m.seed(SEED, audited=False)
        m.fill_turnover(FIRST, LAST)
        m.fill_balances(FIRST, LAST)

    build()
    balances = rows(m.balances())
    for step in ("replace_slices", "drop_slices", "fill_turnover"):  # the last one stops right after the seed
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(m if step == "fill_turnover" else m.wh, step, stop)
            build()
        m.resume(FIRST, LAST)
        assert rows(m.balances()) == balances


def test_streams_keep_every_posting_over_restarts(spark, m, tmp_path):
    posts, folder = m.inputs.postings, str(tmp_path / "in")
    m.seed(SEED, audited=False)
    for part in ("oper_date <> '2018-01-02'", "oper_date = '2018-01-02'"):  # the second part changes an earlier day
        posts.where(part).repartition(2).write.mode("append").parquet(folder)
        run_turnover_stream(m, folder, str(tmp_path / "checkpoint"), files_per_batch=1, balance_range=(FIRST, LAST))
    streamed = rows(m.turnover()), rows(m.balances())
    m.fill_turnover(FIRST, LAST)
    m.fill_balances(FIRST, LAST)
    assert streamed == (rows(m.turnover()), rows(m.balances())) and len(streamed[0]) == len(ex.EXPECTED_TURNOVER)


def test_a_watermarked_stream_keeps_late_postings_over_restarts(spark, m, tmp_path):
    folder = str(tmp_path / "in")
    for days in ((1, 2, 6), (2, 3, 9), (1, 20)):
        spark.createDataFrame([(dt.date(2018, 1, d), 1, 2, 1.0, 1.0) for d in days], ex.POSTINGS_DDL).coalesce(1).write.mode("append").parquet(folder)
        sink = run_watermarked_stream(m, folder, str(tmp_path / "checkpoint"), delay_days=3)
    found = {r.on_date.day: (r.credit_amount, r.late_sides) for r in sink.outcome().where("account_rk = 1").collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 0), 6: (1, 0), 9: (1, 0)}
