"""Exact de-duplication of texts by an exchange of compressed fingerprints.

Most texts occur once, and shuffling them to find that out wastes the network.
So each partition first sends only its sorted text hashes, Golomb-coded, to the
owners of the hash ranges.  An owner answers each partition with a bitmap of the
hashes that occur elsewhere too.  Only texts with such a hash are then shuffled
and compared byte by byte.

A partition sends each distinct hash once, so a text with millions of copies
costs its owner one entry per partition; the byte comparison is a grouping that
Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.llm import golomb
from quietwire.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bits of a text hash that are exchanged; a chance match only costs one more byte comparison.
HASH_BITS = 48
#: Up to this many suspect hashes (16 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _column(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    return (b["hash"].to_numpy(dtype=np.int64) for b in batches)


def _send(owners: int, hashes_of: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]]):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(hashes_of(batches))
        if not found:
            return
        values, counts = np.unique(np.concatenate(found).astype(np.uint64), return_counts=True)
        owner = (values >> np.uint64(HASH_BITS - 16)).astype(np.int64) * owners >> 16
        cuts = np.flatnonzero(np.diff(owner)) + 1
        sender = TaskContext.get().partitionId()
        for own, vals, cnt in zip(np.split(owner, cuts), np.split(values, cuts), np.split(counts, cuts), strict=True):
            if len(vals):
                yield pd.DataFrame({"sender": [sender], "owner": [int(own[0])], "hashes": [golomb.encode(vals)],
                                    "repeated": [np.packbits(cnt > 1).tobytes()]})
    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For one hash range: per sender, a bitmap of its hashes that occur more than once."""
    sent = [golomb.decode(b) for b in messages["hashes"]]
    local = [np.unpackbits(np.frombuffer(r, dtype=np.uint8), count=len(s)).astype(bool)
             for r, s in zip(messages["repeated"], sent, strict=True)]
    _, where, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    bits = np.split((counts > 1)[where] | np.concatenate(local), np.cumsum([len(s) for s in sent])[:-1])
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"],
                         "duplicates": [np.packbits(b).tobytes() for b in bits]})


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for blob, bitmap in zip(batch["hashes"], batch["duplicates"], strict=True):
            values = golomb.decode(blob)
            flags = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), count=len(values)).astype(bool)
            yield pd.DataFrame({"hash": values[flags].astype(np.int64)})


def repeated_hashes(rows: DataFrame, hashes_of: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]] = _column) -> DataFrame:
    """The distinct hashes (HASH_BITS wide) that occur more than once, as column ``hash``.

    They are those of column ``hash``, or what ``hashes_of`` makes of each task's rows.  It runs
    in the worker that encodes them, so no second worker has to hold them.
    """
    owners = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    messages = materialize(rows.mapInPandas(
        _send(owners, hashes_of), "sender int, owner int, hashes binary, repeated binary"), "hash-messages")
    answers = messages.groupBy("owner").applyInPandas(_answer, "sender int, owner int, duplicates binary")
    return (messages.join(answers, ["sender", "owner"]).select("hashes", "duplicates")
            .mapInPandas(_suspects, "hash long").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are identical up to runs of white space.

    Returns one row per input row: the id column, ``keep_id`` (smallest id among
    the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    - A null text counts as empty, so null, empty and missing texts form one group.
    - Rows without an id come last: one stays only if no copy has an id.
    - Of rows that repeat both id and text, exactly one is kept.
    - An empty table gives an empty result; other columns are not read.
    """
    text = normalised(F.col(text_col))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    short = F.shiftrightunsigned(F.xxhash64("text"), 64 - HASH_BITS)
    rows = materialize(base.select("id", short.alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "text-hashes")

    suspects = materialize(repeated_hashes(rows.select("hash")), "suspect-hashes")
    if suspects.count() <= BROADCAST_HASHES:
        suspects = F.broadcast(suspects)
    groups = (base.withColumn("hash", short).join(suspects, "hash", "left_semi")
              .groupBy("text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    # Rows that repeat id and text: the first one speaks for them.
    again = (rows.groupBy("digest", "id").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", F.col("id").alias("again_id"), "first"))
    found = rows.join(groups, "digest", "left").join(
        again.withColumnRenamed("digest", "again_digest"),
        (F.col("digest") == F.col("again_digest")) & F.col("id").eqNullSafe(F.col("again_id")), "left")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | (F.col("id").eqNullSafe(F.col("keep_id"))
                                         & (F.col("row") == F.coalesce("first", "row")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
