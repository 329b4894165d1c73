"""Reports on what moderation does: volumes, outcomes, hot senders, rule effects.

All reports start from one per-message fact table (:func:`message_facts`):
each distinct record with its decode status, whether a block drops it and
whether masking changed it.  Every aggregate below combines partial results
map-side, so a hot sender, receiver or hour never arrives at one task row by
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietwire.functions import block_key
from quietwire.functions.time import utc_day, utc_hour
from quietwire.operators.blocking import lookup_blocks
from quietwire.operators.changelog import latest_by_key
from quietwire.operators.masking import mask_column, ranked_terms, term_candidates, term_steps, term_steps_with
from quietwire.operators.ordered import asof_latest, bucket_width
from quietwire.operators.wire import EMPTY, OK, REJECTED
from quietwire.plans.moderation import _records, _rules, decoded_messages
from quietwire.plans.rule_tables import _term_log, block_intervals
from quietwire.plans.rules import Rules
from quietwire.plans.sql_views import ALL_VIEWS, MODERATION_VIEWS, intervals_sql, mask_sql, stars_sql
from quietwire.session import materialize


def message_facts(records: DataFrame, rules: Rules, mask_blocked: bool = False) -> DataFrame:
    """``seq, ts, sender, receiver, status, block_key, is_blocked, is_delivered, is_masked``.

    ``is_masked`` says whether masking changes the text: of delivered messages, or
    with ``mask_blocked`` of every ok message.
    """
    decoded = decoded_messages(records)
    looked = lookup_blocks(decoded, rules.blocks, rules.broadcast_blocks)
    ok = F.col("status") == OK
    is_blocked = ok & F.col("block_seq").isNotNull()
    delivered = ok & ~is_blocked
    judged = ok if mask_blocked else delivered
    if rules.terms is not None:
        masked = F.when(judged, F.coalesce(mask_column(F.col("text"), rules.terms) != F.col("text"),
                                              F.lit(False))).otherwise(F.lit(False))
    else:
        looked = rules.masked(looked.withColumn("__deliverable", F.when(judged, F.col("text"))),
                              src="__deliverable", dst="__masked")
        masked = judged & F.coalesce(F.col("__masked") != F.col("text"), F.lit(False))
    return looked.select("seq", "ts", "sender", "receiver", "status", "block_key", "text",
                         is_blocked.alias("is_blocked"), delivered.alias("is_delivered"),
                         masked.alias("is_masked"))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_facts(_records(spark, data_dir), _rules(spark, data_dir))


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: records, ok, blocked, delivered and masked messages."""
    return _facts(spark, data_dir).groupBy("sender").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == OK).alias("ok"),
        F.count_if("is_blocked").alias("blocked"),
        F.count_if("is_delivered").alias("delivered"),
        F.count_if("is_masked").alias("masked"))


def receiver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver: messages addressed, blocked, delivered and distinct senders."""
    ok = _facts(spark, data_dir).where(F.col("status") == OK)
    return ok.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("is_blocked").alias("blocked"),
        F.count_if("is_delivered").alias("delivered"),
        F.count_distinct("sender").alias("senders"))


def pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sender, receiver): messages, delivered, first and last timestamp."""
    ok = _facts(spark, data_dir).where(F.col("status") == OK)
    return ok.groupBy("sender", "receiver").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_delivered").alias("delivered"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: records, ok, empty, rejected, blocked and delivered."""
    f = _facts(spark, data_dir)
    return f.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == OK).alias("ok"),
        F.count_if(F.col("status") == EMPTY).alias("empty"),
        F.count_if(F.col("status").isin(*REJECTED)).alias("rejected"),
        F.count_if("is_blocked").alias("blocked"),
        F.count_if("is_delivered").alias("delivered"))


def daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null senders of ok messages per UTC day (exact)."""
    ok = decoded_messages(_records(spark, data_dir)).where(F.col("status") == OK)
    return ok.groupBy(utc_day(F.col("ts")).alias("day")).agg(F.count_distinct("sender").alias("senders"))


def top_dropped_senders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` non-null senders with the most messages dropped by blocks."""
    f = _facts(spark, data_dir).where(F.col("is_blocked") & F.col("sender").isNotNull())
    counts = f.groupBy("sender").agg(F.count(F.lit(1)).alias("dropped"))
    top = counts.orderBy(F.col("dropped").desc(), F.col("sender").asc()).limit(k)
    w = Window.orderBy(F.col("dropped").desc(), F.col("sender").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender", "dropped")


def block_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current block key: how many messages it drops (0 when none)."""
    rules = _rules(spark, data_dir)
    f = message_facts(_records(spark, data_dir), rules).where("is_blocked")
    dropped = f.groupBy("block_key").agg(F.count(F.lit(1)).alias("dropped"))
    return (rules.blocks.select("key")
            .join(dropped.withColumnRenamed("block_key", "key"), on="key", how="left")
            .select("key", F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped")))


def term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active term: delivered messages its masking step changed, and asterisks added."""
    rules = _rules(spark, data_dir)
    f = message_facts(_records(spark, data_dir), rules).where(F.col("is_delivered") & F.col("text").isNotNull())
    snapshot = latest_by_key(_term_log(spark, data_dir))
    if rules.terms is not None:
        terms = ranked_terms(snapshot)
        steps = f.select(F.explode(term_steps(F.col("text"), rules.terms)).alias("h"))
    else:
        terms = materialize(ranked_terms(snapshot))
        if rules.index is not None:
            steps = f.select(F.explode(rules.index.steps(F.col("text"))).alias("h"))
        else:
            steps = _term_steps_joined(materialize(f.select("seq", "text")), rules, terms)
    per = steps.groupBy(F.col("h.i").alias("position")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("h.stars").cast("long").alias("stars"))
    return (terms.join(per, on="position", how="left")
            .select("term", "position", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("stars", F.lit(0)).cast("long").alias("stars")))


def _term_steps_joined(delivered: DataFrame, rules: Rules, ranked_terms: DataFrame) -> DataFrame:
    """Fold steps per message when the term list is only available as a table."""
    pairs, short = term_candidates(delivered, rules.term_table)
    if short:
        inline = F.array(*[F.lit(t) for t in short])
        pairs = pairs.unionByName(delivered.select("seq", F.explode(inline).alias("term")))
    ranked = (pairs.join(ranked_terms.select("term", "position"), on="term")
              .groupBy("seq").agg(F.array_sort(F.collect_list(F.struct("term", "position"))).alias("__ranked")))
    return (delivered.join(ranked, on="seq")
            .select(F.explode(term_steps_with(F.col("text"), F.col("__ranked"))).alias("h")))


def count_before(probes: DataFrame, events: DataFrame, width: int) -> DataFrame:
    """For each probe ``(key, seq)`` (unique): how many events of the same key have a smaller seq.

    No pairs are formed.  Events are counted per ``(key, seq bucket)`` and
    turned into running totals per key (one row per bucket); a probe takes
    the total through the last earlier bucket (an as-of lookup on that small
    table) plus a running count inside its own bucket, where probes and
    events are ordered together per ``(key, bucket)``.
    """
    def bucket(c: str):
        return F.floor(F.col(c) / F.lit(width)).cast("long")

    probes = materialize(probes)
    ev = materialize(events.select("key", "seq")).withColumn("b", bucket("seq"))
    pr = probes.select("key", "seq").withColumn("b", bucket("seq"))

    running = Window.partitionBy("key").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (ev.groupBy("key", "b").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("through", F.sum("n").over(running)).select("key", "b", "through"))
    earlier = asof_latest(pr, totals, by=["key"], width=1 << 10, probe_seq="b", update_seq="b",
                          carry=["through"], out="__prev")

    both = (pr.withColumn("__kind", F.lit(0))
            .unionByName(ev.select("key", "seq", "b").withColumn("__kind", F.lit(1))))
    inside = Window.partitionBy("key", "b").orderBy("seq", "__kind").rowsBetween(Window.unboundedPreceding,
                                                                                  Window.currentRow)
    same = (both.withColumn("same", F.sum("__kind").over(inside)).where(F.col("__kind") == 0)
            .select("key", "seq", "same"))
    counted = (earlier.select("key", "seq", F.coalesce(F.col("__prev.through"), F.lit(0)).alias("earlier"))
               .join(same, on=["key", "seq"]))
    return (probes.join(counted, on=["key", "seq"], how="left")
            .withColumn("before", (F.coalesce("earlier", F.lit(0)) + F.coalesce("same", F.lit(0))).cast("long"))
            .drop("earlier", "same"))


def pre_block_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block interval: ok messages under that key sent before the block began."""
    intervals = block_intervals(spark, data_dir).select("key", F.col("start_seq").alias("seq"))
    ok = decoded_messages(_records(spark, data_dir)).where(F.col("status") == OK)
    events = ok.select(block_key(F.col("receiver"), F.col("sender")).alias("key"), "seq")
    events = events.join(intervals.select("key").distinct(), on="key", how="left_semi")
    width = bucket_width(_records(spark, data_dir).select("seq"))
    counted = count_before(intervals, events, width)
    return counted.select("key", F.col("seq").alias("start_seq"), F.col("before").alias("messages"))


__all__ = ["block_effect", "count_before", "daily_active_senders", "hourly_traffic", "message_facts",
           "pair_traffic", "pre_block_messages", "receiver_stats", "sender_stats", "term_hits",
           "top_dropped_senders"]


# ------------------------------------------------ reference SQL (DuckDB)

_FACTS_SQL = MODERATION_VIEWS + f""",
facts AS (
  SELECT m.seq, m.ts, m.sender, m.receiver, m.status,
         (o.seq IS NOT NULL AND b.seq IS NOT NULL) AS is_blocked,
         (d.seq IS NOT NULL) AS is_delivered,
         coalesce(d.text <> o.text, false) AS is_masked
  FROM messages m
  LEFT JOIN okm o ON o.seq = m.seq
  LEFT JOIN blocked b ON b.seq = m.seq
  LEFT JOIN delivered d ON d.seq = m.seq
)"""

SENDER_STATS_SQL = _FACTS_SQL + """
SELECT sender, count(*) AS records, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE is_blocked) AS blocked, count(*) FILTER (WHERE is_delivered) AS delivered,
       count(*) FILTER (WHERE is_masked) AS masked
FROM facts GROUP BY sender"""

RECEIVER_STATS_SQL = _FACTS_SQL + """
SELECT receiver, count(*) AS received, count(*) FILTER (WHERE is_blocked) AS blocked,
       count(*) FILTER (WHERE is_delivered) AS delivered, count(DISTINCT sender) AS senders
FROM facts WHERE status = 'ok' GROUP BY receiver"""

PAIR_TRAFFIC_SQL = _FACTS_SQL + """
SELECT sender, receiver, count(*) AS messages, count(*) FILTER (WHERE is_delivered) AS delivered,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM facts WHERE status = 'ok' GROUP BY sender, receiver"""

HOURLY_TRAFFIC_SQL = _FACTS_SQL + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS records,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status IN ('malformed', 'unknown_field', 'bad_type')) AS rejected,
       count(*) FILTER (WHERE is_blocked) AS blocked, count(*) FILTER (WHERE is_delivered) AS delivered
FROM facts GROUP BY 1"""

DAILY_ACTIVE_SENDERS_SQL = ALL_VIEWS + """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT sender) AS senders FROM okm GROUP BY 1"""

TOP_DROPPED_SENDERS_SQL = MODERATION_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, sender) AS INTEGER) AS rank, sender, dropped
FROM (SELECT sender, count(*) AS dropped FROM blocked WHERE sender IS NOT NULL GROUP BY sender)
ORDER BY dropped DESC, sender LIMIT 100"""

BLOCK_EFFECT_SQL = MODERATION_VIEWS + """
SELECT s.key, count(b.seq) AS dropped
FROM block_snapshot s LEFT JOIN blocked b ON b.block_key = s.key GROUP BY s.key"""

TERM_HITS_SQL = MODERATION_VIEWS + f""",
dm AS (SELECT o.seq, o.text FROM okm o WHERE o.text IS NOT NULL
       AND o.block_key NOT IN (SELECT key FROM block_snapshot)),
steps AS (
  SELECT a.term, a.position,
         {mask_sql('dm.text', 'list_slice((SELECT terms FROM term_list), 1, a.position - 1)')} AS before
  FROM dm CROSS JOIN active_terms a
),
after AS (
  SELECT term, position, before, {mask_sql('before', '[term]')} AS after FROM steps
)
SELECT term, position, count(*) FILTER (WHERE after <> before) AS messages,
       CAST(coalesce(sum({stars_sql('after')} - {stars_sql('before')}) FILTER (WHERE after <> before), 0) AS BIGINT)
         AS stars
FROM after GROUP BY term, position"""

PRE_BLOCK_MESSAGES_SQL = ALL_VIEWS + """,
iv AS (""" + intervals_sql("block_log", "value IS NOT NULL", False).replace("\nWITH ", "WITH ", 1) + """)
SELECT iv.key, iv.start_seq, count(o.seq) AS messages
FROM iv LEFT JOIN okm o ON o.block_key = iv.key AND o.seq < iv.start_seq
GROUP BY iv.key, iv.start_seq"""
