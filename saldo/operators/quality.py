"""Data-quality checks on the delivered extracts and loaded tables.

Each check is one DataFrame plan. Checks over postings aggregate before any
join, so a hot account reaches a join as one row per day, not per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.dates import day_series, lit_date
from saldo.functions.ledger import ASSET, LIABILITY, ledger_prefix
from saldo.functions.money import WIDE
from saldo.operators.temporal import daily_rates, overlapping_pairs
from saldo.schemas import TableSpec


def violations(df: DataFrame, spec: TableSpec, unreadable: str | None = None) -> DataFrame:
    """(table_name, column_name, rule, violations) for rows breaking not-null and length rules.

    'null': a required column is NULL or an empty string. 'length': more
    characters than declared (trailing blanks count). 'format': a date or number
    that is listed in the column ``unreadable``, if given. One scan per table.
    """
    checks = []
    for c in spec.required:
        if c not in df.columns:
            continue
        col = F.col(c)
        bad = col.isNull()
        if isinstance(df.schema[c].dataType, T.StringType):
            bad = bad | (col == F.lit(""))
        checks.append((c, "null", bad))
    for c, n in spec.max_lengths.items():
        if c in df.columns:
            checks.append((c, "length", F.length(F.col(c)) > F.lit(n)))
    if unreadable:
        for f in spec.schema.fields:
            if f.name in df.columns and not isinstance(f.dataType, T.StringType):
                checks.append((f.name, "format", F.exists(unreadable, lambda cell: cell["column_name"] == f.name)))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint")
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    per_rule = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                  F.col(f"v{i}").alias("violations"))
                         for i, (c, r, _) in enumerate(checks)])
    return (counts.select(F.inline(per_rule))
            .where(F.col("violations") > 0)
            .select(F.lit(spec.name).alias("table_name"), "column_name", "rule", "violations"))


def type_anomalies(accounts: DataFrame) -> DataFrame:
    """Versions whose type is not exactly the Cyrillic asset or liability letter."""
    ok = F.coalesce(F.col("char_type").isin(ASSET, LIABILITY), F.lit(False))
    return accounts.where(~ok).select("account_rk", "data_actual_date", "char_type")


def ledger_key_collisions(ledger_raw: DataFrame) -> DataFrame:
    """First-order keys under which several second-order accounts were delivered."""
    return (ledger_raw.groupBy("ledger1_account", "start_date")
            .agg(F.count_distinct("ledger_account").alias("ledger_accounts"),
                 F.max_by("ledger_account", "file_line").alias("survivor"))
            .where(F.col("ledger_accounts") > 1))


def duplicate_lines(postings: DataFrame) -> DataFrame:
    """Lines delivered more than once, identical in every column (NULLs equal)."""
    cols = postings.columns
    return (postings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unmapped_prefixes(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Account-number prefixes with no ledger account (or not numeric)."""
    acc = (accounts.where(F.col("account_number").isNotNull())
           .select("account_rk", ledger_prefix(F.col("account_number")).alias("prefix")))
    per_prefix = acc.groupBy("prefix").agg(F.count_distinct("account_rk").alias("account_count"))
    known = ledger.select(F.col("ledger_account").alias("known")).distinct()
    return (per_prefix.withColumn("no", F.col("prefix").try_cast("int"))
            .join(known, F.col("no") == F.col("known"), "left_anti")
            .select("prefix", "account_count"))


def snapshot_currency_conflicts(snapshots: DataFrame) -> DataFrame:
    """Accounts whose snapshots hold more than one currency (NULL counts as a value)."""
    g = snapshots.groupBy("account_rk").agg(
        (F.count_distinct("currency_rk")
         + F.max(F.col("currency_rk").isNull().cast("int"))).alias("currency_count"),
        F.count(F.lit(1)).alias("snapshot_count"))
    return g.where(F.col("currency_count") > 1)


def overlapping_account_versions(accounts: DataFrame) -> DataFrame:
    return overlapping_pairs(accounts, "account_rk")


def overlapping_rate_versions(rates: DataFrame) -> DataFrame:
    return overlapping_pairs(rates, "currency_rk")


def rate_coverage_gaps(rates: DataFrame, start, end) -> DataFrame:
    """(currency_rk, on_date) of [start, end] with no rate in force for a currency that has rates."""
    cal = (rates.select("currency_rk").distinct()
           .select("currency_rk", F.explode(day_series(lit_date(start), lit_date(end))).alias("on_date")))
    covered = daily_rates(rates, start, end).select("currency_rk", "on_date")
    return cal.join(covered, ["currency_rk", "on_date"], "left_anti")


def postings_out_of_window(postings: DataFrame, start, end) -> DataFrame:
    """Days outside [start, end] that have postings, with counts and debit sums."""
    out = postings.where((F.col("oper_date") < lit_date(start)) | (F.col("oper_date") > lit_date(end)))
    return (out.groupBy("oper_date")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.coalesce(F.sum(F.col("debet_amount").cast("decimal(23,8)")),
                            F.lit(0)).cast(WIDE).alias("debet_amount")))


def sides_outside_validity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting sides whose account has no version valid on the posting day.

    Sides are counted per (day, account, side) first; only those aggregates
    meet the versions, so a hot account costs one row per day in the join.
    """
    sides = postings.select("oper_date", F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("credit").alias("side"),
                 F.col("credit_amount").cast("decimal(23,8)").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("debit").alias("side"),
                 F.col("debet_amount").cast("decimal(23,8)").alias("amount")))))
    per_day = (sides.groupBy("oper_date", "account_rk", "side")
               .agg(F.count(F.lit(1)).alias("posting_count"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE).alias("amount")))
    v = accounts.where(F.col("data_actual_end_date").isNotNull()).select(
        F.col("account_rk").alias("v_rk"), "data_actual_date", "data_actual_end_date")
    cond = ((F.col("account_rk") == F.col("v_rk"))
            & F.col("oper_date").between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    return per_day.join(v, cond, "left_anti").select(
        "oper_date", "account_rk", "side", "posting_count", "amount")
