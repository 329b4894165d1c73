"""Graph algorithms over the block graph, as iterated DataFrame jobs.

Both algorithms keep the graph as an edge DataFrame and run one round per
iteration: joins and aggregates that combine map-side, with the lineage cut
by a checkpoint in the shared checkpoint folder after each round so that a
lost executor never replays earlier rounds.  Only scalars (a change count, a
rank sum) reach Spark's driver.

- :func:`connected_components` alternates the large-star and small-star
  operations of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014), which converges in O(log^2 n) rounds; the label of a
  component is its smallest vertex name (binary string order).
- :func:`pagerank` is power iteration with the dangling mass spread
  uniformly, run until the largest relative change is below a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize


def _stars_round(edges: DataFrame) -> DataFrame:
    """One large-star then one small-star round on edges ``u, v`` (u != v)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    # Large star: link every larger neighbour of u to the smallest of u's closed neighbourhood.
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    large = (both.join(low, on="u").where(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    # Small star: link u and its smaller neighbours to the smallest of them.
    oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    low2 = oriented.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    small = (oriented.join(low2, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .unionByName(low2.select("u", F.col("m").alias("v"))))
    return small.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every vertex of undirected edges ``src, dst``.

    ``component`` is the smallest vertex name of the node's component.
    """
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    current = materialize(edges.where(F.col("src") != F.col("dst"))
                          .select(F.col("src").alias("u"), F.col("dst").alias("v")).distinct())
    for _ in range(max_rounds):
        nxt = materialize(_stars_round(current))
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.groupBy("u").agg(F.min("v").alias("p"))
    return (nodes.join(parent, nodes["node"] == parent["u"], "left")
            .select("node", F.coalesce(F.least("node", "p"), F.col("node")).alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 1000) -> DataFrame:
    """``node, rank`` for directed edges ``src, dst`` (ranks sum to 1).

    rank(v) = (1 - d)/n + d * (sum over u->v of rank(u)/outdeg(u) + D/n),
    where D is the rank held by vertices without out-edges.  Parallel edges
    count once.  Iteration stops when no rank changes by more than ``tol``
    relative to itself, which bounds the remaining error by about
    ``tol * d / (1 - d)``.

    Ranks move between executors only: a broadcast would pass them all through Spark's
    driver in every round.
    """
    links = edges.select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = (links.select(F.col("src").alias("node"))
             .unionByName(links.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), on="node", how="left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    weighted = materialize(links.join(out, on="src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("d")).first()["d"] or 0.0
    for _ in range(max_iter):
        flow = (weighted.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), on="src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = materialize(
            ranks.join(flow.withColumnRenamed("dst", "node").hint("shuffle_hash"), on="node", how="left")
            .select("node", "has_out", F.col("rank").alias("old"),
                    (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("d")).first()
        ranks, dangling = new.drop("old"), stats["d"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_iter} iterations")
    return ranks.select("node", "rank")
