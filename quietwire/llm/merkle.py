"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Each group of rows (say, a language) is a tree whose runs of
``FANOUT`` neighbouring nodes are hashed into one node above them; the tops of all
groups form one more tree, whose root stands for the whole dataset.  A row's proof
holds the digests beside its path to the root, so anyone who knows the root can check
the row without the rest of the data.

Proofs come from pointer jumping.  Every inner node starts with a pointer to its parent
and the digests of its siblings.  Joining the nodes with themselves makes each pointer
skip to where its target points and appends the target's digests, so the distance
doubles with every join until all pointers end at the root.  Leaves then take over their
parent's proof in one last join.

No task holds more than one run or one proof: leaves are numbered by range partitions,
so a group that holds most rows is spread like any other.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietwire.session import materialize

FANOUT = 8
#: The name of the tree over the groups; names of groups are empty or begin with "=".
TOP = "^"
PROOF = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 in hex of the values, each written as its size in bytes, a colon and itself, or ``-`` if null."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _name(level: Column, place: Column) -> Column:
    return F.concat_ws(":", level.cast("string"), place.cast("string"), "tree")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the rank within ``tree``, and ``nodes``, the size of the tree, to stored rows."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = ["tree", *order]
    ranged = materialize(nodes.repartitionByRange(parts, *by).sortWithinPartitions(*by)
                         .withColumn("at", F.monotonically_increasing_id()), "ranked-leaves")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    # One row per tree and partition it touches.
    found = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.select("tree", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("size").over(Window.partitionBy("tree")).alias("nodes"))
    return (ranged.join(materialize(starts, "leaf-offsets"), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The runs of every level above numbered leaves: ``tree, place, nodes, hashes, hash``."""
    levels, below = [], leaves.select("tree", "place", "nodes", "hash")
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        runs = below.where("nodes > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("nodes") / FANOUT).alias("nodes")).agg(
            F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"].alias("hashes"))
        below = materialize(runs.withColumn("hash", F.sha2(F.array_join("hashes", ""), 256)), "tree-level")
        levels.append(below)
        most = ceil(most / FANOUT)
    return levels


def _beside(hashes: Column, at: Column) -> Column:
    """The digests left and right of one node in its run."""
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(hashes, at + 2, F.lit(FANOUT)), "").alias("right"))


def _pointers(runs: DataFrame, level: int) -> DataFrame:
    """``id, up, proof`` of the nodes in the runs of one level: each points to its run."""
    parts = runs.select("tree", "place", "hashes", F.posexplode("hashes").alias("i", "hash"))
    return parts.select(_name(F.lit(level - 1), F.col("place") * FANOUT + F.col("i")).alias("id"),
                        _name(F.lit(level), F.col("place")).alias("up"),
                        F.array(_beside(F.col("hashes"), F.col("i"))).alias("proof"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def prove(leaves: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest in ``leaf_col``.

    ``group_col`` splits the rows into trees, ordered by the bytes of its name with null
    first; ``order_cols`` order the leaves of a tree, null first.  ``subroot`` is the top
    of the row's tree.  ``proof`` is an array with one ``left, right`` pair of joined
    digests per level; :func:`fold` leads from it to the root.

    Equal rows are separate leaves.  A tree of one leaf has that leaf as its top, and a
    dataset of one row is its own root with an empty proof.  An empty table gives an
    empty result.  All other columns are kept; of the three new names, the new columns
    replace the old.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    order = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate([*order_cols, leaf_col])])
    stored = materialize(leaves.select(tree.alias("tree"), order.alias("order"), F.col(leaf_col).alias("hash"),
                                       F.struct(*kept).alias("row")), "leaves")
    numbered = _numbered(stored, ["order"]).drop("order")
    levels = _grow(numbered)

    # The top of each tree is a leaf of the tree over all groups.
    lone = numbered.where("nodes = 1").select("tree", "hash", F.lit(0).alias("level"))
    tops = _union([lone] + [runs.where("nodes = 1").select("tree", "hash", F.lit(i + 1).alias("level"))
                            for i, runs in enumerate(levels)])
    groups = materialize(_numbered(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "hash", "level"),
                                   ["group"]), "tree-tops")
    upper = _grow(groups)
    root = (upper[-1] if upper else groups).select("hash").first()
    links = groups.select(_name(F.lit(0), F.col("place")).alias("up"), F.col("group").alias("tree"), "level").select(
        _name(F.col("level"), F.lit(0)).alias("id"), "up", F.array().cast(PROOF).alias("proof"))

    jumps = materialize(_union([links] + [_pointers(runs, i + 2) for i, runs in enumerate(levels[1:])]
                               + [_pointers(runs, i + 1) for i, runs in enumerate(upper)]), "pointers")
    for _ in range(ceil(log2(len(levels) + len(upper) + 1))):
        ahead = jumps.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"))
        jumps = materialize(jumps.join(ahead, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"),
            F.concat("proof", F.coalesce("more", F.array().cast(PROOF))).alias("proof")), "pointers")

    tops = groups.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"))
    parents = lone.select("tree", F.lit(0).alias("level"), F.lit(0).cast("long").alias("place"),
                          F.lit(None).cast("array<string>").alias("hashes"))
    if levels:
        parents = parents.unionByName(levels[0].select("tree", F.lit(1).alias("level"), "place", "hashes"))
    above = (parents.join(tops, "tree").withColumn("id", _name(F.col("level"), F.col("place")))
             .join(jumps.drop("up"), "id").select("id", "hashes", "subroot", "proof"))
    is_lone = F.col("nodes") == 1
    parent = F.when(is_lone, _name(F.lit(0), F.lit(0))).otherwise(_name(F.lit(1), F.floor(F.col("place") / FANOUT)))
    own = F.when(F.col("hashes").isNull(), F.array().cast(PROOF)).otherwise(
        F.array(_beside(F.col("hashes"), (F.col("place") % FANOUT).cast("int"))))
    return numbered.withColumn("id", parent).join(above, "id").select(
        "row.*", "subroot", F.lit(root["hash"] if root else None).alias("root"), F.concat(own, "proof").alias("proof"))
