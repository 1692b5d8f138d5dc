"""Form 101 export to a CSV file and import into a copy table.

Amounts are written as plain decimal text (cast to string first, so zero is
``0.00000000`` rather than an exponent form) and read back with the report's
declared decimal types, so the round trip is exact. The report has one row
per (period, chapter, ledger account, type), bounded by the chart of
accounts, so the export is written as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.plans.audit import Audit
from saldo.plans.warehouse import F101, F101_COPY, Warehouse
from saldo.schemas import F101_SCHEMA
from saldo.sources.extracts import ABSENT


def export_report(wh: Warehouse, path: str, audit: Audit | None = None) -> None:
    report = wh.read("dm", F101)
    cols = [F.col(f.name).cast("string").alias(f.name) for f in F101_SCHEMA.fields]
    with (audit or Audit(wh)).around(("export", "")):
        (report.select(*cols).coalesce(1).write.mode("overwrite")
         .option("header", True).option("sep", ",")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_report_csv(spark, path: str) -> DataFrame:
    """The exported file with the report's types; header case and column order are free."""
    raw = spark.read.option("header", True).option("sep", ",").option("inferSchema", False).option("nullValue", ABSENT).csv(path)
    by_lower = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for f in F101_SCHEMA.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        if isinstance(f.dataType, T.DateType):
            c = F.to_date(c)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def import_report(wh: Warehouse, path: str, audit: Audit | None = None) -> None:
    """Append the exported file to the copy table, creating it empty if missing."""
    with (audit or Audit(wh)).around(("import", "")):
        wh.create_like("dm", F101_COPY, "dm", F101)
        wh.append("dm", F101_COPY, read_report_csv(wh.spark, path))
