"""Approximate summaries of the postings: distinct accounts, quantiles, heavy hitters, samples.

All are single aggregations with bounded per-group state (HyperLogLog++,
Greenwald-Khanna summaries), so a hot day or month never materialises its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.dates import lit_date


def account_sides(postings: DataFrame) -> DataFrame:
    return postings.select("oper_date", F.explode(
        F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))


def approx_distinct_accounts_per_day(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (account_sides(postings).groupBy("oper_date")
            .agg(F.approx_count_distinct("account_rk", rsd).cast("bigint").alias("accounts")))


def amount_quantiles_by_month(postings: DataFrame, start, end, accuracy: int = 10_000) -> DataFrame:
    """p50 / p90 / p99 of debit amounts per month; each value is an amount of the month."""
    p = postings.where(F.col("oper_date").between(lit_date(start), lit_date(end))
                       & F.col("debet_amount").isNotNull())
    q = F.percentile_approx("debet_amount", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy(F.trunc("oper_date", "month").alias("month")).agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts on at least ``share`` of all posting sides, with their side counts.

    Counting is a partial aggregate per account; only accounts above the
    threshold survive, so the result is at most 1/share rows.
    """
    sides = account_sides(postings)
    total = sides.count()
    per = sides.groupBy("account_rk").agg(F.count(F.lit(1)).alias("sides"))
    return per.where(F.col("sides") >= F.lit(total * share)).select("account_rk", "sides")


def sample_postings(postings: DataFrame, fraction: float = 0.001, seed: int = 20180101) -> DataFrame:
    """Bernoulli sample of postings read from files: each line is kept with probability ``fraction``.

    A line's place in its file decides, so a seed gives the same lines however the
    files are split among tasks.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53)) / float(1 << 53)
    return postings.where(chance < fraction)
