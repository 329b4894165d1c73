"""Block lists that are too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from quietwire.operators import blocking


def _tables(spark):
    names = F.concat(F.lit("user"), (F.col("id") % 97).cast("string"))
    messages = spark.range(5000).select(
        F.col("id").alias("seq"), names.alias("sender"),
        F.when(F.col("id") % 11 > 0, F.concat(F.lit("ü"), (F.col("id") % 89).cast("string"))).alias("receiver"))
    rules = [("ü1:user1", "no", 1), ("null:user22", "", 2), ("nobody:none", "spam", 3)]
    rules += [(f"ü{i % 89}:user{i % 97}", "x", i) for i in range(4, 5000, 7) if i % 11]
    blocks = spark.createDataFrame(rules, "key string, value string, seq long").dropDuplicates(["key"])
    return messages, blocks


def test_filtered_joins_equal_plain_joins(spark):
    messages, blocks = _tables(spark)
    blocks = blocks.cache()
    blocked = {r["key"] for r in blocks.collect()}
    keyed = {r["seq"]: f"{r['receiver'] or 'null'}:{r['sender']}" for r in messages.collect()}
    want = {seq for seq, key in keyed.items() if key in blocked}
    assert 500 < len(want) < 4500
    kept = blocking.drop_blocked(messages, blocks, broadcast=False)
    assert kept.columns == ["block_key", *messages.columns]
    assert sorted(r["seq"] for r in kept.collect()) == sorted(set(keyed) - want)
    assert sorted(r["seq"] for r in blocking.keep_blocked(messages, blocks, broadcast=False).collect()) == sorted(want)


def test_filter_rules_most_messages_out_and_no_blocked_one(spark):
    messages, blocks = _tables(spark)
    bitmap, bits = blocking.key_filter(blocks)
    marked = blocking._may_be_blocked(blocking.with_block_key(messages), bitmap, bits)
    known = blocks.select(F.col("key").alias("block_key"), F.lit(True).alias("known"))
    rows = marked.join(known, "block_key", "left").groupBy("known", "__suspect").count().collect()
    count = {(r["known"], r["__suspect"]): r["count"] for r in rows}
    assert (True, False) not in count
    assert count.get((None, True), 0) < 0.15 * count[(None, False)]


def test_empty_block_list_and_filter_beyond_the_limit(spark):
    messages, blocks = _tables(spark)
    assert blocking.drop_blocked(messages, blocks.limit(0), broadcast=False).count() == 5000
    spark.conf.set(blocking.BROADCAST_LIMIT_CONF, "100")
    try:
        assert blocking.key_filter(blocks) is None
        plain = blocking.drop_blocked(messages, blocks, broadcast=False).count()
    finally:
        spark.conf.unset(blocking.BROADCAST_LIMIT_CONF)
    assert plain == blocking.drop_blocked(messages, blocks, broadcast=True).count()
