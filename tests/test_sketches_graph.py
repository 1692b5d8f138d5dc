"""Approximate summaries and graph analytics against brute-force answers on built rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from saldo.operators import graph, sketches
from saldo.session import session_conf
from tests.example import POSTINGS_DDL

D = dt.date


def _postings(spark, rows):
    return spark.createDataFrame(rows, POSTINGS_DDL)


def test_approx_distinct_close_to_exact(spark, sf01):
    p = spark.read.parquet(f"{sf01}/ft_posting_f.parquet")
    approx = {r.oper_date: r.accounts for r in sketches.approx_distinct_accounts_per_day(p).collect()}
    exact = {r.oper_date: r.n for r in sketches.account_sides(p).groupBy("oper_date")
             .agg(F.count_distinct("account_rk").alias("n")).collect()}
    errs = [abs(approx[d] - n) / n for d, n in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_are_amounts_with_small_rank_error(spark, sf01):
    p = spark.read.parquet(f"{sf01}/ft_posting_f.parquet")
    q = sketches.amount_quantiles_by_month(p, D(2018, 1, 1), D(2018, 12, 31)).collect()
    assert len(q) == 12
    for r in q[:3]:
        vals = np.array([x.debet_amount for x in p.where(
            (F.trunc("oper_date", "month") == F.lit(r.month)) & F.col("debet_amount").isNotNull()).collect()])
        for v, target in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert v in set(vals)
            assert abs((vals <= v).mean() - target) <= 0.01


def test_heavy_hitters_match_exact_counts(spark, sf01):
    p = spark.read.parquet(f"{sf01}/ft_posting_f.parquet")
    n = 2 * p.count()
    exact = {r.account_rk: r["count"] for r in sketches.account_sides(p).groupBy("account_rk").count().collect()}
    got = {r.account_rk: r.sides for r in sketches.heavy_hitters(p).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(c - exact[a]) <= 0.001 * n for a, c in got.items())


def test_sample_is_seeded_subset(spark, sf01):
    p = spark.read.parquet(f"{sf01}/ft_posting_f.parquet")
    a, b = sketches.sample_postings(p), sketches.sample_postings(p)
    n = p.count()
    assert a.exceptAll(b).count() == 0 and a.exceptAll(p).count() == 0
    assert abs(a.count() - 0.001 * n) <= 4 * (0.001 * n) ** 0.5
    rows, parts = sorted(map(str, a.collect())), a.rdd.getNumPartitions()
    with session_conf(spark, **{"spark.sql.files.maxPartitionBytes": "100k", "spark.sql.files.openCostInBytes": "1k"}):
        split = sketches.sample_postings(spark.read.parquet(f"{sf01}/ft_posting_f.parquet"))
        assert split.rdd.getNumPartitions() > parts
        assert sorted(map(str, split.collect())) == rows


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    rows = [(D(2018, 1, 1), rnd.randint(1, 60), rnd.randint(1, 60), 1.0, None) for _ in range(50)]
    rows += [(D(2018, 1, 2), 99, 99, None, None), (D(2018, 1, 2), 7, 7, 1.0, 1.0)]  # self-postings
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for _, c, d, _, _ in rows:
        a, b = find(c), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    want = {x: min(y for y in parent if find(y) == find(x)) for x in parent}
    got = {r.account_rk: r.component_rk for r in graph.connected_components(_postings(spark, rows)).collect()}
    assert got == want


def test_page_rank_matches_power_iteration(spark):
    rnd = random.Random(5)
    rows = [(D(2018, 1, 1), rnd.randint(1, 12), rnd.randint(1, 12), 1.0, 1.0) for _ in range(40)]
    rows.append((D(2018, 1, 1), 50, 50, 1.0, 1.0))  # a node with only a self-posting
    nodes = sorted({r[1] for r in rows} | {r[2] for r in rows})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, c, d, _, _ in rows:
        if c != d:
            w[ix[c], ix[d]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        contrib = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    got = {x.account_rk: x.rank for x in graph.page_rank(_postings(spark, rows)).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - r[ix[v]]) < 1e-8 for v in nodes)


def test_edges_stay_where_they_are_when_ranks_are_passed_on(spark):
    postings = spark.createDataFrame([(i % 7, i % 5) for i in range(70)], "credit_account_rk long, debet_account_rk long")
    with session_conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        edges = graph._edges_by_source(postings, 4)
        joined = edges.join(spark.range(7).withColumnRenamed("id", "src").hint("merge"), "src")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 30
    assert plan.count("Exchange") == 1
