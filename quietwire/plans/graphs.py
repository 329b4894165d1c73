"""Graph jobs over the current block list.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns one job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.operators.changelog import latest_by_key
from quietwire.operators.graph import connected_components, pagerank
from quietwire.plans.rule_tables import _block_log, block_lists_by_receiver, split_blocks
from quietwire.plans.sql_views import ALL_VIEWS
from quietwire.session import materialize


def block_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src`` (receiver) to ``dst`` (sender) for every current block with both names."""
    pairs = split_blocks(latest_by_key(_block_log(spark, data_dir)))
    return pairs.select(F.col("receiver").alias("src"), F.col("sender").alias("dst"))


def block_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of accounts linked by current blocks: ``user, component, size``."""
    comp = connected_components(block_edges(spark, data_dir))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, on="component").select(F.col("node").alias("user"), "component", "size")


def sender_block_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over current blocks, edges from receiver to sender: ``user, rank``."""
    return pagerank(block_edges(spark, data_dir)).select(F.col("node").alias("user"), "rank")


def similar_lists(lists: DataFrame, percent: int = 80) -> DataFrame:
    """``receiver, group_id, size``: receivers whose ``senders`` lists are nearly equal, directly or through others.

    Two lists are similar if they share at least ``percent`` of the senders in either.
    Equal lists are one class from the start.  A list that is similar to another shares
    one of its few rarest senders with it, so classes meet on those only; senders that
    many block lead to no comparison, and no similar pair is missed.
    """
    classes = materialize(lists.groupBy("senders").agg(F.min("receiver").alias("id")))
    common = classes.select("id", F.size("senders").alias("n"), F.explode("senders").alias("sender"))
    blockers = common.groupBy("sender").agg(F.count(F.lit(1)).alias("blockers"))
    ranked = common.join(blockers, "sender").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("blockers", "sender"))).alias("s"))
    # Very short lists are similar to equal ones only.
    least, most = (F.col("n") * percent + 99) / 100, F.col("n") * 100 / percent
    rare = materialize(ranked.where((F.floor(least) < F.col("n")) | (F.floor(most) > F.col("n"))).select(
        "id", "n", F.explode(F.slice("s", F.lit(1), F.col("n") - F.floor(least).cast("int") + 1)["sender"]).alias("sender")))
    other = rare.select(F.col("id").alias("other"), F.col("n").alias("m"), "sender")
    pairs = rare.join(other, "sender").where("id < other").where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select(
        "id", "other").distinct()
    named = classes.select("id", "senders")
    both = pairs.join(named, "id").join(named.select(F.col("id").alias("other"), F.col("senders").alias("theirs")), "other")
    shared = F.size(F.array_intersect("senders", "theirs"))
    links = both.where(100 * shared >= percent * (F.size("senders") + F.size("theirs") - shared))
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    found = materialize(lists.join(classes, "senders").join(groups, F.col("id") == F.col("node"), "left").select(
        "receiver", F.coalesce("component", "id").alias("group_id")))
    return found.join(found.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")), "group_id").select("receiver", "group_id", "size")


def block_list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers whose current block lists are nearly the same: shared, imported or coordinated lists."""
    return similar_lists(block_lists_by_receiver(spark, data_dir).select("receiver", "senders"))


# ------------------------------------------------ reference SQL (DuckDB)

BLOCK_GRAPH_COMPONENTS_SQL = ALL_VIEWS + """,
split AS (
  SELECT split_part(key, ':', 1) AS a, substr(key, strpos(key, ':') + 1) AS b
  FROM block_snapshot WHERE strpos(key, ':') > 0
),
edges AS (
  SELECT a AS u, b AS v FROM split WHERE a <> '' AND b <> ''
  UNION SELECT b, a FROM split WHERE a <> '' AND b <> ''
),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT u, u FROM edges
    UNION
    SELECT r.node, e.v FROM r JOIN edges e ON e.u = r.other
  )
  SELECT node, min(other) AS component FROM r GROUP BY node
)
SELECT node AS user, component, count(*) OVER (PARTITION BY component) AS size FROM reach"""
