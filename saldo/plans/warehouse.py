"""The table layers: detail (ds), marts (dm) and the audit log (logs).

Each layer is a catalog database whose location lies under one warehouse
folder. Marts are Parquet tables partitioned by their slice columns (day, or
report period), so replacing a day or a period touches only that slice:
the new rows are computed first and then take the place of the old ones, and
requested slices without new rows are dropped. A failure leaves the old slices,
and rerunning a slice never duplicates it.

Tables that are rewritten from themselves (keyed upserts) get their new version in
a folder of its own. One change of the catalog then points the table there, so it
always holds either the old rows or the new ones. Old versions stay on disk for
readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.operators.periods import each_day
from saldo.schemas import (AUDIT_SCHEMA, BALANCE_SCHEMA, DETAIL_SPECS, F101_SCHEMA,
                           TURNOVER_SCHEMA, TableSpec)
from saldo.session import ensure_checkpoint_dir, session_conf, shared_dir

LAYERS = ("ds", "dm", "logs")
TURNOVER = "dm_account_turnover_f"
BALANCE = "dm_account_balance_f"
F101 = "dm_f101_round_f"
F101_COPY = "dm_f101_round_f_v2"
F101_RESTATED = "dm_f101_round_f_restated"
LOG = "logs"
NULL_SLICE = "__HIVE_DEFAULT_PARTITION__"  # how the catalog names the slice of rows with null
DAYS_WRITTEN = 4  # rows that hold for a time are moved by stretches of 2**4 days
NOTE = "saldo."  # table properties with this prefix belong to the jobs


def _sql_type(t: T.DataType) -> str:
    return t.simpleString().upper()


def _literal(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _by_day(periods: DataFrame) -> DataFrame:
    """``periods`` day by day, moved to the tasks that write them while they are still short."""
    stretch = lambda day: F.shiftright(F.unix_date(day), DAYS_WRITTEN)
    first = F.date_from_unix_date(F.shiftleft("stretch", DAYS_WRITTEN))
    cut = periods.select("*", F.explode(F.sequence(stretch("from_date"), stretch("to_date"))).alias("stretch")).hint("rebalance", "stretch")
    return each_day(cut.withColumns({"from_date": F.greatest("from_date", first),
                                     "to_date": F.least("to_date", F.date_add(first, (1 << DAYS_WRITTEN) - 1))}))


class Warehouse:
    """Catalog databases ``<name>_ds``, ``<name>_dm``, ``<name>_logs`` under ``location``."""

    def __init__(self, spark: SparkSession, location: str, name: str = "saldo"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name
        self._slice_columns: dict[tuple[str, str], list[str]] = {}
        ensure_checkpoint_dir(spark)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse in the shared folder."""
        tag = uuid.uuid4().hex[:12]
        wh = cls(spark, f"{shared_dir(spark)}/saldo-{label}-{tag}", f"saldo_{tag}")
        wh.create_layers()
        return wh

    # -- names -----------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.db(layer)}`.`{name}`"

    def path(self, *parts: str) -> str:
        return "/".join((self.location,) + parts)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db(layer)}.{name}")

    # -- DDL -------------------------------------------------------------
    def create_layers(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` "
                           f"LOCATION '{self.path(layer)}'")

    def create_table(self, layer: str, name: str, schema: T.StructType,
                     partition_by=()) -> None:
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(layer, name)} ({cols}) "
                       f"USING parquet{part}")
        self._slice_columns.setdefault((layer, name), list(partition_by))

    def create_like(self, layer: str, name: str, like_layer: str, like: str) -> None:
        """An empty table with the schema of another (created only if missing)."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(layer, name)} "
                       f"LIKE {self.table(like_layer, like)} USING parquet")

    def create_detail_tables(self) -> None:
        for spec in DETAIL_SPECS:
            self.create_detail_table(spec)

    def create_detail_table(self, spec: TableSpec) -> None:
        self.create_table("ds", spec.name, spec.schema, spec.partition_by)

    def create_marts(self) -> None:
        self.create_table("dm", TURNOVER, TURNOVER_SCHEMA, ("on_date",))
        self.create_table("dm", BALANCE, BALANCE_SCHEMA, ("on_date",))
        self.create_table("dm", F101, F101_SCHEMA, ("from_date", "to_date"))

    def create_log(self) -> None:
        self.create_table("logs", LOG, AUDIT_SCHEMA)

    def drop_table(self, layer: str, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer, name)}")

    def slices(self, layer: str, name: str) -> list[dict]:
        """The slices that a table has now, with their values as text, or None for null."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.table(layer, name)}").collect()
        cells = [[part.split("=", 1) for part in row[0].split("/")] for row in found]
        return [{k: None if v == NULL_SLICE else v for k, v in row} for row in cells]

    # -- notes that outlast a run, kept with the table -------------------------
    def note(self, layer: str, name: str, **values) -> None:
        pairs = ", ".join(f"{_literal(f'{NOTE}{k}')} = {_literal(str(v))}" for k, v in values.items())
        self.spark.sql(f"ALTER TABLE {self.table(layer, name)} SET TBLPROPERTIES ({pairs})")

    def notes(self, layer: str, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.table(layer, name)}").collect()
        return {r["key"].removeprefix(NOTE): r["value"] for r in rows if r["key"].startswith(NOTE)}

    # -- writes ----------------------------------------------------------
    def _in_table_order(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        cols = self.read(layer, name).columns
        return df.select(*cols)

    def _partitions(self, layer: str, name: str) -> list[str]:
        """The slice columns of a table; they never change, so the catalog is asked once."""
        key = layer, name
        if key not in self._slice_columns:
            columns = self.spark.catalog.listColumns(f"{self.db(layer)}.{name}")
            self._slice_columns[key] = [c.name for c in columns if c.isPartition]
        return self._slice_columns[key]

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        parts = self._partitions(layer, name)
        out = self._in_table_order(df, layer, name)
        if parts:
            # Few files per slice; AQE splits a hot slice and merges small ones.
            out = out.hint("rebalance", *parts)
        out.write.insertInto(self.table(layer, name))

    def drop_slices(self, layer: str, name: str, slices: list[dict]) -> None:
        """Drop partitions; missing ones are ignored. Spark deletes their files."""
        step = 200
        for i in range(0, len(slices), step):
            specs = ", ".join(
                "PARTITION (" + ", ".join(f"{k} = {_literal(v)}" for k, v in s.items()) + ")"
                for s in slices[i:i + step])
            self.spark.sql(f"ALTER TABLE {self.table(layer, name)} DROP IF EXISTS {specs}")

    def replace_slices(self, layer: str, name: str, df: DataFrame, slices: list[dict]) -> list[tuple[str, ...]]:
        """Replace whole slices; those without new rows end up empty. Returns the slices that got rows, as text.

        New files take the place of old ones only when all are written, so a
        failure leaves the table as it was. ``df`` may read the table, these slices included.

        Where the slices are days (on_date), ``df`` may have from_date and to_date instead. A row is
        then repeated for its days, but only where they are written.
        """
        parts, filled = self._partitions(layer, name), Observation()
        slice_text = F.concat_ws("|", *(F.coalesce(F.col(p).cast("string"), F.lit("None")) for p in parts))
        # A task that reads facts sums them up in memory before they are shuffled, so what it reads is kept small.
        settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.parquet.compression.codec": "zstd",
                    "spark.sql.files.maxPartitionBytes": "16m", "spark.sql.files.openCostInBytes": "1m"}
        if "on_date" in parts and "on_date" not in df.columns:
            rows = self._in_table_order(_by_day(df), layer, name)
            # A task's rows grow when they are repeated; with open files for all its days they need no sorting.
            settings |= {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.maxConcurrentOutputFileWriters": "64"}
        else:
            rows = self._in_table_order(df, layer, name).hint("rebalance", *parts)
        rows = rows.observe(filled, F.concat_ws("\n", F.collect_set(slice_text)).alias("slices"))
        # A micro-batch of a stream belongs to a session of its own, whose settings rule its writes.
        with session_conf(df.sparkSession, **settings):
            rows.write.insertInto(self.table(layer, name), overwrite=True)
        found = sorted(tuple(line.split("|")) for line in filled.get["slices"].split("\n") if line)
        self.drop_slices(layer, name, [s for s in slices if tuple(str(s[p]) for p in parts) not in found])
        return found

    def replace_table(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace a table without slices by ``df``, which may read the table itself."""
        version = self.path(layer, f"{name}-{uuid.uuid4().hex}")
        self._in_table_order(df, layer, name).write.parquet(version)
        self.spark.sql(f"ALTER TABLE {self.table(layer, name)} SET LOCATION {_literal(version)}")
        self.spark.catalog.refreshTable(self.table(layer, name))
