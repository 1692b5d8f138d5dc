"""Detail tables delivered as Parquet, and their loaded (deduplicated) view.

A delivered table may repeat its business key; the row delivered later
(greater ``file_line``) is the correction. ``as_loaded`` keeps that row whole,
which is what a keyed upsert in delivery order leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.schemas import SPECS

LINE = "file_line"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, key, order: str = LINE, keep_order: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, kept whole.

    Runs as a grouped ``max_by`` so the map side pre-aggregates: a key that
    repeats many times never reaches one task as a whole group.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and (keep_order or c != order)]
    payload = [c for c in df.columns if c not in key]
    out = (df.groupBy(*key)
           .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_row")))
    return out.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c)
                        for c in df.columns if c in key or c in rest])


def as_loaded(df: DataFrame, name: str) -> DataFrame:
    """The table a keyed load leaves: the latest delivered row per business key."""
    spec = SPECS[name]
    if not spec.key or LINE not in df.columns:
        return df.drop(LINE) if LINE in df.columns else df
    return latest_per_key(df, spec.key)


def read_loaded(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return as_loaded(read_table(spark, source_dir, name), name)


class Detail:
    """Lazy handles on the detail tables of one source folder, as loaded."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def loaded(self, name: str) -> DataFrame:
        return read_loaded(self.spark, self.source_dir, name)

    @property
    def postings(self) -> DataFrame:
        return self.raw("ft_posting_f")

    @property
    def late_postings(self) -> DataFrame:
        return self.raw("ft_posting_f_late")

    @property
    def snapshots(self) -> DataFrame:
        return self.loaded("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.loaded("md_account_d")

    @property
    def rates(self) -> DataFrame:
        return self.loaded("md_exchange_rate_d")

    @property
    def ledger(self) -> DataFrame:
        return self.loaded("md_ledger_account_s")

    @property
    def currencies(self) -> DataFrame:
        return self.loaded("md_currency_d")
