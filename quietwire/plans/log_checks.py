"""Checks on the raw message log and on how its block keys meet the block list.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns one job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietwire.functions import ascii_lower, block_key, strip_edges
from quietwire.operators.changelog import latest_by_key
from quietwire.operators.records import distinct_records, late_records as late_records_op
from quietwire.operators.records import producer_retries as producer_retries_op
from quietwire.operators.wire import OK, reject_records
from quietwire.plans.moderation import _records, decoded_messages, moderate_batch
from quietwire.plans.rule_tables import _block_log
from quietwire.plans.sql_views import ALL_VIEWS, MODERATION_VIEWS
from quietwire.session import materialize


def dedup_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per log position, bytes unchanged; producer retries all stay."""
    return distinct_records(_records(spark, data_dir))


def write_dedup_message_log(spark: SparkSession, data_dir: str, output: str, fmt: str = "parquet") -> None:
    """Write the de-duplicated log as a table, replacing any earlier run's output."""
    dedup_message_log(spark, data_dir).write.format(fmt).mode("overwrite").save(output)


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the producer sent more than once (equal key, value and ts)."""
    return producer_retries_op(_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ts trails what the log had already seen by over 10 minutes."""
    return late_records_op(_records(spark, data_dir), lag_seconds=600.0)


def _ok_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = decoded_messages(_records(spark, data_dir)).where(F.col("status") == OK)
    return ok.select("seq", "sender", "receiver",
                     block_key(F.col("receiver"), F.col("sender")).alias("block_key"))


def colliding_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block keys that two or more distinct (receiver, sender) pairs share."""
    per_key = _ok_keys(spark, data_dir).groupBy("block_key").agg(
        F.count_distinct(F.struct("receiver", "sender")).alias("pairs"),
        F.count(F.lit(1)).alias("messages"))
    return per_key.where(F.col("pairs") >= 2)


def case_variant_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current blocks that miss messages only because of case or edge spaces.

    A snapshot key qualifies when no message has exactly that block key; it
    is paired with every message block key equal to it after removing edge
    white space and lower-casing ASCII letters.
    """
    # One row per distinct message block key, read by two joins: stored once.
    used = materialize(_ok_keys(spark, data_dir).groupBy("block_key").agg(F.count(F.lit(1)).alias("messages")))
    snapshot = latest_by_key(_block_log(spark, data_dir)).select("key")
    unmatched = snapshot.join(used.select(F.col("block_key").alias("key")), on="key", how="left_anti")

    def norm(c):
        return ascii_lower(strip_edges(F.col(c)))

    left = unmatched.withColumn("norm", norm("key"))
    right = used.select(F.col("block_key").alias("matched_key"), "messages").withColumn("norm", norm("matched_key"))
    return left.join(right, on="norm").select("key", "matched_key", "messages")


# ------------------------------------------------ reference SQL (DuckDB)

DEDUP_MESSAGE_LOG_SQL = ALL_VIEWS + """
SELECT seq, ts, key, value FROM ml"""

PRODUCER_RETRIES_SQL = ALL_VIEWS + """
SELECT min(seq) AS first_seq, count(*) AS copies, key, ts FROM ml
GROUP BY key, value, ts HAVING count(*) >= 2"""

LATE_RECORDS_SQL = ALL_VIEWS + """
SELECT seq, ts, watermark_ts, (epoch_us(watermark_ts) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
      FROM ml)
WHERE (epoch_us(watermark_ts) - epoch_us(ts)) > 600000000"""

COLLIDING_BLOCK_KEYS_SQL = ALL_VIEWS + """
SELECT block_key, count(DISTINCT {'r': receiver, 's': sender}) AS pairs, count(*) AS messages
FROM okm GROUP BY block_key HAVING count(DISTINCT {'r': receiver, 's': sender}) >= 2"""

CASE_VARIANT_BLOCKS_SQL = ALL_VIEWS + """,
used AS (SELECT block_key, count(*) AS messages FROM okm GROUP BY block_key),
unmatched AS (SELECT key FROM block_snapshot WHERE key NOT IN (SELECT block_key FROM used))
SELECT u.key, m.block_key AS matched_key, m.messages
FROM unmatched u JOIN used m
  ON translate(trim(u.key, ' ' || chr(9) || chr(13) || chr(10)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(m.block_key, ' ' || chr(9) || chr(13) || chr(10)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')"""


def rejects_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records per sender and status, to find broken clients.

    One row per (sender, status) with status malformed, unknown_field or
    bad_type; a record without key counts under a null sender.
    """
    rejected = distinct_records(reject_records(_records(spark, data_dir)))
    return (rejected.withColumn("sender", F.col("key").cast("string"))
            .groupBy("sender", "status").agg(F.count(F.lit(1)).alias("records")))


REJECTS_BY_SENDER_SQL = ALL_VIEWS + """
SELECT sender, status, count(*) AS records FROM messages
WHERE status IN ('malformed', 'unknown_field', 'bad_type') GROUP BY sender, status"""


def repeats_within(messages: DataFrame, by: list[str], seconds: int) -> DataFrame:
    """Rows whose predecessor among rows equal in ``by`` is at most ``seconds`` older.

    Rows are ordered by ``ts``, then ``seq``.  Time is cut into slots of that length,
    so a predecessor lies in the same slot or is the last row of the one before: a
    message repeated all month is spread over as many groups as it has slots.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000))
    rows = materialize(messages).withColumn("__slot", slot).withColumn("__at", F.struct("ts", "seq"))
    last = rows.groupBy(*by, "__slot").agg(F.max("__at").alias("__at")).withColumn("__slot", F.col("__slot") + 1)
    order = Window.partitionBy(*by, "__slot").orderBy("__at")
    both = rows.withColumn("__row", F.lit(True)).unionByName(last, allowMissingColumns=True)
    found = both.withColumn("__before", F.lag("__at").over(order)).where("__row")
    near = F.unix_micros("ts") - F.unix_micros("__before.ts") <= seconds * 1_000_000
    return found.where(near).select(*messages.columns, F.col("__before.seq").alias("previous_seq"),
                                    F.col("__before.ts").alias("previous_ts"))


def delivered_dedup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages that repeat an equal one within a minute: retries that reached users."""
    return repeats_within(moderate_batch(spark, data_dir), ["sender", "receiver", "text"], 60)


DELIVERED_DEDUP_CHECK_SQL = MODERATION_VIEWS + """
SELECT * FROM (
  SELECT seq, ts, sender, receiver, text, lag(seq) OVER w AS previous_seq, lag(ts) OVER w AS previous_ts
  FROM delivered WINDOW w AS (PARTITION BY sender, receiver, text ORDER BY ts, seq))
WHERE epoch_us(ts) - epoch_us(previous_ts) <= 60000000"""


def differing_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """The distinct rows that two tables of the same columns hold a different number of times.

    Adds ``expected`` and ``actual``, the two numbers.  Nulls are equal, and order does not
    matter.  Both sides are counted in one exchange.
    """
    sides = expected.select("*", F.lit(1).alias("__e"), F.lit(0).alias("__a")).unionByName(
        actual.select("*", F.lit(0).alias("__e"), F.lit(1).alias("__a")))
    return (sides.groupBy(*expected.columns).agg(F.sum("__e").alias("expected"), F.sum("__a").alias("actual"))
            .where("expected != actual"))
