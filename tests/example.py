"""The worked example: six accounts, one January, one report. All rows are made up for the test."""

import datetime as dt

D = dt.date
ACT, PAS, LAT = "А", "П", "A"

ACCOUNTS = [
    # data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
    (D(2017, 1, 1), D(2050, 12, 31), 1, "40702810000000000001", PAS, 1, "810"),
    (D(2017, 1, 1), D(2050, 12, 31), 2, "30102840000000000002", ACT, 2, "840"),
    (D(2017, 1, 1), D(2018, 1, 2), 3, "30102643000000000003", ACT, 1, "643"),
    (D(2018, 1, 4), D(2050, 12, 31), 3, "30102643000000000003", ACT, 1, "643"),
    (D(2018, 1, 2), D(2050, 12, 31), 4, "45201840000000000004", ACT, 2, "840"),
    (D(2017, 1, 1), D(2050, 12, 31), 5, "40702810000000000005", LAT, 1, "810"),
]
ACCOUNTS_DDL = ("data_actual_date date, data_actual_end_date date, account_rk bigint, "
                "account_number string, char_type string, currency_rk bigint, currency_code string")

SNAPSHOTS = [(D(2017, 12, 31), 1, 1, 1000.0), (D(2017, 12, 31), 2, 2, 10.0),
             (D(2017, 12, 31), 3, 1, 500.0), (D(2017, 12, 31), 5, 1, 70.0)]
SNAPSHOTS_DDL = "on_date date, account_rk bigint, currency_rk bigint, balance_out double"

RATES = [(D(2017, 12, 31), D(2018, 1, 1), 2, 50.0, "840"),
         (D(2018, 1, 2), D(2018, 1, 3), 2, 60.0, "840"),
         (D(2018, 1, 4), None, 2, 70.0, "840")]
RATES_DDL = ("data_actual_date date, data_actual_end_date date, currency_rk bigint, "
             "reduced_cource double, code_iso_num string")

LEDGER = [(407, 40702, ACT, D(2017, 1, 1)), (301, 30102, ACT, D(2017, 1, 1))]
LEDGER_DDL = "ledger1_account int, ledger_account int, chapter string, start_date date"

POSTINGS = [
    (D(2018, 1, 1), 1, 2, 100.0, 2.0),
    (D(2018, 1, 2), 2, 3, 1.0, 60.0),
    (D(2018, 1, 2), 1, 4, 180.0, 3.0),
    (D(2018, 1, 3), 1, 3, 40.0, 40.0),
    (D(2018, 1, 4), 3, 2, 70.0, 1.0),
    (D(2018, 1, 4), 1, 1, 5.0, None),
]
POSTINGS_DDL = ("oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
                "credit_amount double, debet_amount double")

EXPECTED_TURNOVER = [
    (D(2018, 1, 1), 1, 100, 100, 0, 0), (D(2018, 1, 1), 2, 0, 0, 2, 100),
    (D(2018, 1, 2), 1, 180, 180, 0, 0), (D(2018, 1, 2), 2, 1, 60, 0, 0),
    (D(2018, 1, 2), 3, 0, 0, 60, 60), (D(2018, 1, 2), 4, 0, 0, 3, 3),
    (D(2018, 1, 3), 1, 40, 40, 0, 0), (D(2018, 1, 3), 3, 0, 0, 40, 40),
    (D(2018, 1, 4), 1, 5, 5, 0, 0), (D(2018, 1, 4), 2, 0, 0, 1, 1),
    (D(2018, 1, 4), 3, 70, 70, 0, 0),
]


def frames(spark):
    return dict(
        accounts=spark.createDataFrame(ACCOUNTS, ACCOUNTS_DDL),
        snapshots=spark.createDataFrame(SNAPSHOTS, SNAPSHOTS_DDL),
        rates=spark.createDataFrame(RATES, RATES_DDL),
        ledger=spark.createDataFrame(LEDGER, LEDGER_DDL),
        postings=spark.createDataFrame(POSTINGS, POSTINGS_DDL),
    )


def expected_balance(account_rk, day):
    """Expected (balance_out, balance_out_rub) of the worked example, or 'none' for no row."""
    d = day.day
    table = {
        1: {1: (1100, 1100), 2: (1280, 1280), 3: (1320, 1320)},
        2: {1: (12, 600), 2: (11, 540), 3: (11, 540)},
        3: {1: (500, 500), 2: (560, 560), 3: "none"},
        4: {1: "none", 2: (3, 3), 3: (3, 3)},
        5: {1: (None, None), 2: (None, None), 3: (None, None)},
    }
    after = {1: (1325, 1325), 2: (12, 541), 3: (-70, -70), 4: (3, 3), 5: (None, None)}
    return table[account_rk].get(d, after[account_rk]) if d <= 3 else after[account_rk]
