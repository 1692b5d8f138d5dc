"""Table specifications for the detail layer (ds), the marts (dm) and the audit log.

A spec carries everything a loader needs: the declared schema, the business
key, how the extract file is written (separator, encoding, date format) and the
load-time rules (required columns and maximum text lengths).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from saldo.functions.money import MONEY


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    # "upsert" (keyed merge, later line wins) or "append" (recreated, every line kept)
    mode: str = "upsert"
    sep: str = ";"
    encoding: str = "UTF-8"
    # per-column date pattern in the extract file
    date_formats: dict = field(default_factory=dict)
    required: tuple[str, ...] = ()
    max_lengths: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {"DATE": T.DateType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
          "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
          "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _struct(cols: str) -> T.StructType:
    """Build a schema from "name TYPE, ..." using the plain types above."""
    fields = []
    for item in cols.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


FT_BALANCE_F = TableSpec(
    name="ft_balance_f",
    schema=_struct("on_date DATE, account_rk BIGINT, currency_rk BIGINT, balance_out DOUBLE"),
    key=("on_date", "account_rk"),
    date_formats={"on_date": "d.M.yyyy"},
    required=("on_date", "account_rk"),
)

FT_POSTING_F = TableSpec(
    name="ft_posting_f",
    schema=_struct("oper_date DATE, credit_account_rk BIGINT, debet_account_rk BIGINT, "
                   "credit_amount DOUBLE, debet_amount DOUBLE"),
    mode="append",
    date_formats={"oper_date": "d-M-yyyy"},
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
)

MD_ACCOUNT_D = TableSpec(
    name="md_account_d",
    schema=_struct("data_actual_date DATE, data_actual_end_date DATE, account_rk BIGINT, "
                   "account_number STRING, char_type STRING, currency_rk BIGINT, currency_code STRING"),
    key=("data_actual_date", "account_rk"),
    date_formats={"data_actual_date": "yyyy-M-d", "data_actual_end_date": "yyyy-M-d"},
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
)

MD_CURRENCY_D = TableSpec(
    name="md_currency_d",
    schema=_struct("currency_rk BIGINT, data_actual_date DATE, data_actual_end_date DATE, "
                   "currency_code DOUBLE, code_iso_char STRING"),
    key=("currency_rk", "data_actual_date"),
    encoding="windows-1252",
    date_formats={"data_actual_date": "yyyy-M-d", "data_actual_end_date": "yyyy-M-d"},
    required=("currency_rk", "data_actual_date"),
    max_lengths={"code_iso_char": 3},
)

MD_EXCHANGE_RATE_D = TableSpec(
    name="md_exchange_rate_d",
    schema=_struct("data_actual_date DATE, data_actual_end_date DATE, currency_rk BIGINT, "
                   "reduced_cource DOUBLE, code_iso_num STRING"),
    key=("data_actual_date", "currency_rk"),
    date_formats={"data_actual_date": "yyyy-M-d", "data_actual_end_date": "yyyy-M-d"},
    required=("data_actual_date", "currency_rk"),
    max_lengths={"code_iso_num": 3},
)

# Chart of ledger accounts. Declared text lengths follow the detail table.
MD_LEDGER_ACCOUNT_S = TableSpec(
    name="md_ledger_account_s",
    schema=_struct(
        "chapter STRING, chapter_name STRING, section_number INT, section_name STRING, "
        "subsection_name STRING, ledger1_account INT, ledger1_account_name STRING, "
        "ledger_account INT, ledger_account_name STRING, characteristic STRING, "
        "is_resident INT, is_reserve INT, is_reserved INT, is_loan INT, is_reserved_assets INT, "
        "is_overdue INT, is_interest INT, pair_account STRING, start_date DATE, end_date DATE, "
        "is_rub_only INT, min_term STRING, min_term_measure STRING, max_term STRING, "
        "max_term_measure STRING, ledger_acc_full_name_translit STRING, is_revaluation STRING, "
        "is_correct STRING"),
    key=("ledger1_account", "start_date"),
    date_formats={"start_date": "yyyy-M-d", "end_date": "yyyy-M-d"},
    required=("ledger1_account", "ledger_account", "start_date"),
    max_lengths={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
                 "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
                 "pair_account": 5, "min_term": 1, "min_term_measure": 1, "max_term": 1,
                 "max_term_measure": 1, "ledger_acc_full_name_translit": 1,
                 "is_revaluation": 1, "is_correct": 1},
)

# A later balance delivery without the currency column.
FT_BALANCE_F_UPD = TableSpec(
    name="ft_balance_f_upd",
    schema=_struct("on_date DATE, account_rk BIGINT, balance_out DOUBLE"),
    key=("on_date", "account_rk"),
    date_formats={"on_date": "d.M.yyyy"},
    required=("on_date", "account_rk"),
)

DETAIL_SPECS = (FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_CURRENCY_D,
                MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S)
SPECS = {s.name: s for s in DETAIL_SPECS + (FT_BALANCE_F_UPD,)}

# Marts.
TURNOVER_SCHEMA = T.StructType([
    T.StructField("on_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("credit_amount", MONEY),
    T.StructField("credit_amount_rub", MONEY),
    T.StructField("debet_amount", MONEY),
    T.StructField("debet_amount_rub", MONEY),
])

BALANCE_SCHEMA = T.StructType([
    T.StructField("on_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("balance_out", MONEY),
    T.StructField("balance_out_rub", MONEY),
])

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_BUCKETS = ("rub", "val", "total")


def f101_amount_columns(with_r: bool = True) -> list[str]:
    """The 24 amount columns in table order: each measure/bucket, then its r_ twin."""
    out = []
    for m in F101_MEASURES:
        for b in F101_BUCKETS:
            out.append(f"{m}_{b}")
            if with_r:
                out.append(f"r_{m}_{b}")
    return out


F101_SCHEMA = T.StructType(
    [T.StructField("from_date", T.DateType()), T.StructField("to_date", T.DateType()),
     T.StructField("chapter", T.StringType()), T.StructField("ledger_account", T.StringType()),
     T.StructField("characteristic", T.StringType())]
    + [T.StructField(c, MONEY) for c in f101_amount_columns()])

AUDIT_SCHEMA = _struct("log_id BIGINT, job STRING, event STRING, subject STRING, "
                       "log_info STRING, log_date_time TIMESTAMP_NTZ")
