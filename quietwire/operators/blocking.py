"""Blocking: look messages up in the block list and drop the blocked ones.

A message from ``sender`` to ``receiver`` is blocked when the block list holds
the key ``receiver:sender`` (see :func:`quietwire.functions.block_key`).  Any
value counts as blocked, even an empty reason or ``no``; only a delete
unblocks.

The block list is a rule table and usually far smaller than the message
stream, so the join is a broadcast hash join and the message side is never
shuffled.  The broadcast is used only behind a measured size check
(:func:`broadcast_ok`).  For a block list beyond the limit a bitmap of hashed
keys is broadcast instead (:func:`key_filter`).  It rules most messages out, and
only the rest goes through a sort-merge join, where adaptive execution splits a
hot key on the message side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.functions import block_key

# Estimated in-memory bytes of a broadcast hash relation per row, on top of
# the key and value bytes themselves.
ROW_OVERHEAD_BYTES = 64
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
BROADCAST_LIMIT_CONF = "quietwire.broadcast.maxBytes"


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def measured_bytes(df: DataFrame, columns: list[str]) -> int:
    """Bytes a broadcast of ``columns`` of ``df`` would hold (one small aggregate)."""
    size = F.lit(0)
    for c in columns:
        size = size + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return int(row["n"]) * ROW_OVERHEAD_BYTES + int(row["b"] or 0)


def broadcast_ok(df: DataFrame, columns: list[str]) -> bool:
    """Whether ``df`` restricted to ``columns`` is small enough to broadcast."""
    return measured_bytes(df, columns) <= broadcast_limit(df.sparkSession)


def key_filter(blocks: DataFrame) -> tuple[DataFrame, int] | None:
    """A bitmap of the hashed block keys, in rows of 4 KB, and its size in bits.

    With 16 bits a key it passes about six percent of all other keys and never misses
    a blocked one.  None when the bitmap itself is too large to broadcast.
    """
    bits = 1 << max(15, (16 * blocks.count() - 1).bit_length())
    if bits // 8 > broadcast_limit(blocks.sparkSession):
        return None
    place = _place(F.col("key"), bits)
    return (blocks.where(F.col("key").isNotNull())
            .groupBy(F.bitmap_bucket_number(place).alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))), bits


def _place(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def _may_be_blocked(keyed: DataFrame, bitmap: DataFrame, bits: int) -> DataFrame:
    """Messages with a flag ``__suspect`` that is false only when no block can fit."""
    place = _place(F.col("block_key"), bits)
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (position % 8).cast("int")) == 1
    return (keyed.withColumn("__bucket", F.bitmap_bucket_number(place))
            .join(F.broadcast(bitmap), "__bucket", "left")
            .withColumn("__suspect", F.coalesce(hit, F.lit(False))).drop("__bucket", "__bits"))


def with_block_key(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block_key", block_key(F.col("receiver"), F.col("sender")))


def _side(blocks: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(blocks) if broadcast else blocks.hint("merge")


def lookup_blocks(messages: DataFrame, blocks: DataFrame, broadcast: bool) -> DataFrame:
    """Left join: every message plus ``block_reason`` and ``block_seq`` (null if none)."""
    side = blocks.select(F.col("key").alias("block_key"), F.col("value").alias("block_reason"),
                         F.col("seq").alias("block_seq"))
    return with_block_key(messages).join(_side(side, broadcast), on="block_key", how="left")


def drop_blocked(messages: DataFrame, blocks: DataFrame, broadcast: bool) -> DataFrame:
    """Anti join: the messages whose receiver has not blocked their sender."""
    side = blocks.select(F.col("key").alias("block_key"))
    keyed = with_block_key(messages)
    found = None if broadcast else key_filter(blocks)
    if not found:
        return keyed.join(_side(side, broadcast), on="block_key", how="left_anti")
    marked = _may_be_blocked(keyed, *found)
    columns = ["block_key", *messages.columns]
    checked = marked.where("__suspect").join(_side(side, False), on="block_key", how="left_anti")
    return marked.where("not __suspect").select(columns).unionByName(checked.select(columns))


def keep_blocked(messages: DataFrame, blocks: DataFrame, broadcast: bool) -> DataFrame:
    """Inner join: the blocked messages with the rule that blocks each."""
    side = blocks.select(F.col("key").alias("block_key"), F.col("value").alias("block_reason"),
                         F.col("seq").alias("block_seq"))
    keyed = with_block_key(messages)
    found = None if broadcast else key_filter(blocks)
    if found:
        keyed = _may_be_blocked(keyed, *found).where("__suspect").drop("__suspect")
    return keyed.join(_side(side, broadcast), on="block_key", how="inner")
