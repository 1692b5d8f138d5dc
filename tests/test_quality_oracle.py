"""Data-quality checks against DuckDB statements of the same rules, on clean and odd tables."""

import os

import pytest

from saldo.plans import reports
from tests.oracle import assert_same, sql_text

CHECKS = ["duplicate_posting_lines", "account_type_anomalies", "ledger_key_collisions",
          "snapshot_currency_conflicts", "postings_out_of_window", "accounts_as_of_date",
          "dormant_accounts", "overlapping_account_versions", "exchange_rate_coverage_gaps",
          "unmapped_ledger_prefixes", "postings_outside_validity", "extract_validation_report"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference_sql(spark, data_dir, folder, name):
    src = os.path.join(data_dir, folder)
    assert_same(getattr(reports, name)(spark, src), sql_text(name), src)
