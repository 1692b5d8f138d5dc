"""Graph analytics over the account graph formed by postings.

Both algorithms iterate DataFrame joins and aggregations; each round's state
is written to the shared folder, which cuts the lineage and survives lost
executors. Edge lists are aggregated first (one row per account
pair), so a hub account contributes one row per partner, not per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import ensure_checkpoint_dir, session_conf, staged


def undirected_edges(postings: DataFrame) -> DataFrame:
    e = postings.select(F.least("credit_account_rk", "debet_account_rk").alias("a"),
                        F.greatest("credit_account_rk", "debet_account_rk").alias("b"))
    return e.where(F.col("a") != F.col("b")).distinct()


def nodes(postings: DataFrame) -> DataFrame:
    return postings.select(F.explode(F.array("credit_account_rk", "debet_account_rk"))
                           .alias("account_rk")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (a > b) either points at one smaller node or is pointed at."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not degrees.agg(F.bool_or(F.col("out") + F.col("into") > 1)).first()[0]


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label) of every node in ``edges`` (a, b): label is the smallest node it is linked to.

    Each round points the larger neighbours of every node at its smallest one,
    then the smaller neighbours likewise, until only stars around the smallest
    nodes are left. Distances shrink by a constant factor, so a chain of n nodes
    takes about log n rounds. A hub's neighbours are never gathered in one
    place: minima are partial aggregates and Spark may split the joins.
    """

    def nearest(pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with the smallest node, low, among each a and its neighbours."""
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "a")

    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    for _ in range(max_rounds):
        if _only_stars(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = nearest(larger).select(F.explode(F.array("b", "a")).alias("a"), F.col("low").alias("b"))
        now = staged(smaller.where("a <> b").distinct(), "edges")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def connected_components(postings: DataFrame) -> DataFrame:
    """component_rk = smallest account_rk reachable from each account."""
    labels = components(undirected_edges(postings)).withColumnRenamed("node", "account_rk")
    return nodes(postings).join(labels, "account_rk", "left").select(
        "account_rk", F.coalesce("label", "account_rk").alias("component_rk"))


def _edges_by_source(postings: DataFrame, parts: int) -> DataFrame:
    """Weighted edges (src, dst, w), dealt by src and sorted, so that joins on it don't move them again."""
    return (postings.where(F.col("credit_account_rk") != F.col("debet_account_rk"))
            .groupBy(F.col("credit_account_rk").alias("src"), F.col("debet_account_rk").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")).repartition(parts, "src").sortWithinPartitions("src").checkpoint())


def page_rank(postings: DataFrame, damping: float = 0.85, tol: float = 1e-10,
              max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank on credit -> debit edges; dangling mass spreads evenly; ranks sum to 1."""
    spark = postings.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A checkpoint keeps how its rows are dealt as long as the plan cannot change while it runs.
    # So edges stay where they are, and a round only moves what they pass on.
    with session_conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        edges = _edges_by_source(postings, parts)
        out_w = edges.groupBy(F.col("src").alias("account_rk")).agg(F.sum("w").alias("out"))
        ranks = nodes(postings).repartition(parts, "account_rk").join(out_w, "account_rk", "left").checkpoint()
        n = ranks.count()
        ranks = ranks.select("account_rk", "out", F.lit(1.0 / n).alias("rank"))
        for _ in range(max_rounds):
            dangling = ranks.where(F.col("out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
            sent = ranks.where(F.col("out").isNotNull()).select(F.col("account_rk").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
            contrib = (edges.join(sent.hint("merge"), "src")
                       .groupBy(F.col("dst").alias("account_rk")).agg(F.sum(F.col("w") * F.col("share")).alias("c")))
            new = (ranks.join(contrib, "account_rk", "left")
                   .select("account_rk", "out", F.col("rank").alias("old"),
                           (F.lit((1 - damping) / n)
                            + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
                   .checkpoint())
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = new.drop("old")
            if delta < tol:
                return ranks.select("account_rk", "rank")
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
