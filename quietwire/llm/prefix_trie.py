"""A trie of conversations: which openings they share, and what reusing them would save.

A node stands for the turns that some conversations begin with.  The trie is built as a
burst trie.  All conversations start in one container under the root.  A container that
holds more than ``CONTAINER`` different conversations bursts: its head becomes a node of
its own, and its conversations move, without their next turn, into one container per next
turn.  The containers that remain are sorted and swept: neighbours in sorted order share
their longest common opening, so one pass that keeps only the current path yields all
nodes.  An opening that a third of all conversations share is thus spread over many tasks.

Equal conversations are one entry from the start, with the number of its members.  A
single conversation is held as a list of 16-byte turn ids; it is never split.  The number
of burst rounds is the length of the longest opening that over ``CONTAINER`` different
conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize

#: Different conversations that a container holds before it bursts.
CONTAINER = 4096
ROWS = 10_000
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, head binary, up binary")
SUMS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, ids, words`` per conversation: its turns' ids and word counts, in the order of ``turn``.

    Turns without a number come first.  Turns with equal numbers are ordered by their id.  A
    null role or text counts as empty.  An id is a 128-bit hash of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), key.alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    listed = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words"))


def _id_lists(members: DataFrame) -> DataFrame:
    """``same, ends``: the digest of each entry's sorted, comma-joined conversation ids.

    A digest reads its input in order.  So the ids are joined into blocks by many tasks,
    and one task only passes the finished blocks of an entry through the hash.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for same, block in zip(batch["same"], batch["block"], strict=True):
                if same == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = same, sha256()
                state.update(block.encode())
            yield pd.DataFrame(done, columns=["same", "ends"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["same", "ends"])

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(parts, "same", "conv_id").withColumn("part", F.spark_partition_id())
    blocks = ranged.groupBy("same", "part").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("block"))
    return blocks.repartition(parts, "same").sortWithinPartitions("same", "part").select("same", "block").mapInPandas(
        hashed, "same binary, ends string")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of sorted containers; a container's head carries the name of the node above it."""
    nothing = sha256().hexdigest()
    found: list[tuple] = []
    path: list[dict] = []
    container, before = None, []

    def close(depth: int) -> dict:
        """Finish the nodes of the path from ``depth`` on; their children learn their parent's conversation."""
        node = {}
        while len(path) > depth:
            node = path.pop()
            below = node["below"]
            node["leaves"] = sum(c["leaves"] for c in below) or 1
            node["saved"] = (node["n"] - 1) * node["words"] + sum(c["saved"] for c in below)
            found.extend(_row(c, node["first"]) for c in below)
            node["children"], node["below"] = len(below), []
            if path:
                up = path[-1]
                up["below"].append(node)
                up["n"] += node["n"]
                up["first"] = node["first"] if up["first"] is None else min(up["first"], node["first"])
        return node

    def _row(node: dict, parent, head=None, up=None) -> tuple:
        return (node["first"], node["depth"], parent, node["n"], node["children"], node["leaves"], node["saved"],
                node["ends"] or nothing, head, up)

    def start(depth: int, words: int) -> dict:
        return {"first": None, "depth": depth, "n": 0, "words": words, "ends": None, "below": []}

    schema = pa.schema([(n, t) for n, t in zip(
        ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "head", "up"],
        [pa.int64(), pa.int32()] + [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()], strict=True)])

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        for first_row in range(0, batch.num_rows, ROWS):
            for row in batch.slice(first_row, ROWS).to_pylist():
                ids, words = row["ids"], row["words"]
                if container is None or row["head"] != container["head"]:
                    if container:
                        found.append(_row(close(0), None, container["head"], container["up"]))
                    container, before = row, []
                    path.append(start(row["depth"], row["last_words"]))
                same = 0
                while same < len(before) and same < len(ids) and before[same] == ids[same]:
                    same += 1
                close(same + 1)
                path.extend(start(row["depth"] + i + 1, words[i]) for i in range(same, len(ids)))
                end = path[-1]
                end["n"] += row["n"]
                end["first"] = row["first"] if end["first"] is None else min(end["first"], row["first"])
                end["ends"], before = row["ends"], ids
            if len(found) >= ROWS:
                yield flush()
    if container:
        found.append(_row(close(0), None, container["head"], container["up"]))
        yield flush()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the :func:`sequences` of conversations, the empty one included.

    ``conv_id`` is the smallest conversation that begins this way, ``depth`` the number of
    turns, ``parent_conv_id`` the parent's ``conv_id`` (null for the root).  ``n_convs`` counts
    the conversations that begin this way, ``n_children`` the different next turns, ``n_leaves``
    the openings below (or this one) that nothing continues.  ``saved_tokens`` is the number of words that
    need not be read again if every opening from here on is read once.  ``ends_sha256`` is the
    digest of the conversations that end here.

    Conversations without turns end at the root.  No conversations give no rows.
    """
    named = conversations.select("conv_id", F.unhex(F.substring(F.sha2(F.array_join(
        F.transform("ids", F.hex), ""), 256), 1, 32)).alias("same"), "ids", "words")
    named = materialize(named, "conversations")
    entries = named.groupBy("same").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
                                        F.any_value(F.struct("ids", "words")).alias("s")).select("same", "first", "n", "s.*")
    entries = materialize(entries, "distinct-conversations")
    repeated = named.join(entries.where("n > 1").select("same"), "same").select("same", "conv_id")
    alone = F.sha2(F.col("first").cast("string"), 256)
    held = entries.join(_id_lists(repeated), "same", "left").select(
        F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("up"), F.lit(0).alias("depth"), F.lit(0).alias("last_words"),
        "first", "n", F.coalesce("ends", alone).alias("ends"), "ids", "words")

    settled, burst = [], []
    while True:
        held = materialize(held, "containers")
        full = held.groupBy("head").count().where(F.col("count") > CONTAINER).select("head")
        if full.isEmpty():
            settled.append(held)
            break
        full = materialize(full, "full-containers")
        settled.append(held.join(full, "head", "left_anti"))
        moving = held.join(full, "head")
        burst.append(moving.groupBy("head", "up", "depth", "last_words").agg(
            F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.max(F.when(F.size("ids") == 0, F.col("ends"))).alias("ends")))
        held = moving.where(F.size("ids") > 0).select(
            F.unhex(F.substring(F.sha2(F.concat("head", F.col("ids")[0]), 256), 1, 32)).alias("head"), F.col("head").alias("up"),
            (F.col("depth") + 1).alias("depth"), F.col("words")[0].alias("last_words"), "first", "n", "ends",
            F.slice("ids", 2, F.greatest(F.size("ids"), F.lit(1))).alias("ids"),
            F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("words"))

    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["head", "up", "depth", "last_words", "first", "n", "ends", "ids", "words"]
    nodes = rows.select(columns).repartition(parts, "head").sortWithinPartitions("head", "ids").mapInArrow(_sweep, NODE)
    if not burst:
        return nodes.drop("head", "up")
    nodes = materialize(nodes, "trie-nodes")

    # Heads of burst containers gather what lies below them, from the deepest level up.
    done, below = nodes.where("head IS NULL"), nodes.where("head IS NOT NULL")
    for level in reversed(burst):
        level = materialize(level, "burst-heads")
        parents = level.select(F.col("head").alias("up"), F.col("conv_id").alias("parent_conv_id"))
        sums = below.groupBy("up").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                       F.sum("saved_tokens").alias("below")).withColumnRenamed("up", "head")
        known = below.drop("parent_conv_id").join(parents, "up", "left")
        done = done.unionByName(known.where("parent_conv_id IS NOT NULL").select(done.columns))
        heads = level.join(sums, "head", "left").select(
            "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("last_words") + F.coalesce("below", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "head", "up")
        below = materialize(known.where("parent_conv_id IS NULL").select(done.columns).unionByName(heads.select(done.columns)), "trie-heads")
    return done.unionByName(below).drop("head", "up")
