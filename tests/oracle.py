"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from decimal import Decimal
from importlib import resources

import duckdb


def sql_text(name: str, package: str = "saldo.plans") -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duck(source_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.00000001"))
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, source_dir: str) -> int:
    got = rows(df.collect())
    want = rows(duck(source_dir).execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:5]
    return len(got)
