"""Mart jobs on the sample tables against independent DuckDB formulations."""

import pytest

from saldo.plans import marts
from tests.oracle import assert_same, sql_text


@pytest.mark.parametrize("name", ["account_turnover_range", "account_balance_range"])
def test_marts_match_reference_sql(spark, sf001, name):
    df = getattr(marts, name)(spark, sf001)
    assert assert_same(df, sql_text(name), sf001) > 0
