"""Cases that once went wrong without an error."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators.balances import account_balances
from saldo.operators.graph import components
from saldo.plans.warehouse import TURNOVER, Warehouse
from saldo.session import shared_dir


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links).collect()
    assert len(found) == 301 and {r.label for r in found} == {0}


def test_a_failed_replacement_keeps_the_old_slice(spark):
    name = f"kept_{uuid.uuid4().hex}"
    wh = Warehouse(spark, f"{shared_dir(spark)}/{name}", name)
    wh.create_layers()
    wh.create_marts()
    day, later = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    table = wh.read("dm", TURNOVER)

    def rows(days):
        values = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in ("on_date", "account_rk")]
        return spark.createDataFrame([(d, 1) for d in days], "on_date date, account_rk int").select("on_date", "account_rk", *values)

    wh.replace_slices("dm", TURNOVER, rows([day, later]), [{"on_date": day}, {"on_date": later}])
    broken = rows([day]).withColumn("account_rk", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up"):
        wh.replace_slices("dm", TURNOVER, broken, [{"on_date": day}])
    assert wh.read("dm", TURNOVER).count() == 2
    wh.replace_slices("dm", TURNOVER, rows([]), [{"on_date": day}])
    assert [r.on_date for r in wh.read("dm", TURNOVER).collect()] == [later]


def test_balances_keep_eight_decimals(spark):
    accounts = spark.createDataFrame(
        [(dt.date(2018, 1, 1), dt.date(2018, 1, 31), 1, "\u041f")],
        "data_actual_date date, data_actual_end_date date, account_rk int, char_type string")
    amount = F.lit("0.12345678").cast("decimal(23,8)")
    turnover = spark.range(1).select(
        F.lit(dt.date(2018, 1, 1)).alias("on_date"), F.lit(1).alias("account_rk"),
        *(amount.alias(c) for c in ("credit_amount", "credit_amount_rub")),
        *((amount * 0).cast("decimal(23,8)").alias(c) for c in ("debet_amount", "debet_amount_rub")))
    day = dt.date(2018, 1, 1)
    assert account_balances(accounts, turnover, None, day, day).first().balance_out == Decimal("0.12345678")
