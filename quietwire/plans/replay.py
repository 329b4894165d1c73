"""Replaying history: each message judged by the rules in force when it arrived.

For a message at log position ``s``, only rule updates with a smaller
``seq`` apply.  A rule is either on or off, so its history is packed into one sorted
list of the positions at which it switched, and a bisection tells its state at ``s``.
The histories of blocks are broadcast, and so are those of terms unless they are few
enough for the masking expression, so messages are judged in the stage that decodes them.

Rule logs too large for that go through the seq-bucketed as-of operator, which spreads
a hot block key or a popular term over many tasks.  There a message is only probed for
the terms that occur in its text (ASCII-folded) or that consist of ``*``.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.functions import block_key
from quietwire.operators import masking
from quietwire.operators.blocking import broadcast_ok, lookup_blocks
from quietwire.operators.changelog import key_updates
from quietwire.operators.masking import (
    ACTIVE_FLAG,
    DEFAULT_MAX_TERMS,
    TermIndex,
    mask_in_force,
    mask_with,
    term_candidates,
)
from quietwire.operators.ordered import asof_latest, bucket_width, is_on, packed_switches
from quietwire.operators.wire import OK
from quietwire.plans.moderation import DELIVERED_COLUMNS, _records, _rules, decoded_messages
from quietwire.plans.rule_tables import _block_log, _term_log
from quietwire.plans.rules import MAX_INLINE_CONF, Rules
from quietwire.plans.sql_views import REPLAY_VIEWS, mask_sql
from quietwire.session import materialize
from quietwire.sources.versioned import BatchVersionedTable


#: Switches of all terms that are inlined into a plan, and those that a term index may hold.
MAX_INLINE_SWITCHES = 100_000
MAX_INDEXED_SWITCHES = 2_000_000


def ever_active(term_log: DataFrame) -> DataFrame:
    """Every term that was ever flagged ``yes``: the only terms replay can apply."""
    return (term_log.where(F.col("key").isNotNull() & (F.col("value") == ACTIVE_FLAG))
            .select(F.col("key").alias("term")).distinct())


def _replay_probes(kept: DataFrame, term_log: DataFrame) -> DataFrame:
    """``seq, key`` for each message and each ever-active term that could change it."""
    with_text = kept.where(F.col("text").isNotNull())
    pairs, stars = term_candidates(with_text, materialize(ever_active(term_log)))
    every = F.array(*map(F.lit, stars)).cast("array<string>")
    return pairs.select("seq", F.col("term").alias("key")).unionByName(with_text.select("seq", F.explode(every).alias("key")))


def moderate_asof_frames(records: DataFrame, block_log: DataFrame, term_log: DataFrame,
                         width: int | None = None) -> DataFrame:
    """Delivered messages under the rules in force at each message's arrival."""
    ok = decoded_messages(records).where(F.col("status") == OK).drop("status")
    return replay_ok_messages(ok, block_log, term_log, width)


def kept_at_arrival(ok: DataFrame, block_log: DataFrame, width: int | None = None) -> DataFrame:
    """Add ``was_blocked`` to ok messages: whether a block was in force when they arrived.

    Each key's history is one row of switches.  While the histories fit a broadcast,
    messages stay where they are, and a message whose key has no history costs one
    lookup.  Larger block logs, and keys with very long histories, go through the
    seq-bucketed as-of lookup.
    """
    keyed = ok.withColumn("key", block_key(F.col("receiver"), F.col("sender")))
    updates = key_updates(block_log)
    packed = packed_switches(updates, F.col("value").isNotNull())
    if packed is not None:
        packed = materialize(packed)
        if broadcast_ok(packed, ["key", "switches"]):
            return (keyed.join(F.broadcast(packed), on="key", how="left")
                    .withColumn("was_blocked", is_on(F.col("switches"), F.col("seq"))).drop("key", "switches"))
    width = width or bucket_width(ok.select("seq"))
    judged = asof_latest(keyed, updates, by=["key"], width=width, carry=["value"], out="__block")
    return judged.withColumn("was_blocked", F.col("__block.value").isNotNull()).drop("__block", "key")


def _masking_in_force(term_log: DataFrame) -> Callable[[Column, Column], Column] | None:
    """M(text) with the terms in force just before a seq, or None if the terms' histories are too large for that."""
    packed = packed_switches(key_updates(term_log), F.col("value") == ACTIVE_FLAG)
    if packed is None:
        return None
    size = packed.agg(F.coalesce(F.sum(F.length("key")), F.lit(0)).alias("chars"),
                      F.coalesce(F.sum(F.size("switches")), F.lit(0)).alias("switches")).first()
    if size["chars"] > masking.MAX_AUTOMATON_CHARS or size["switches"] > MAX_INDEXED_SWITCHES:
        return None
    switches = {r["key"]: array("q", r["switches"]) for r in packed.collect()}
    limit = int(term_log.sparkSession.conf.get(MAX_INLINE_CONF, str(DEFAULT_MAX_TERMS)))
    if len(switches) <= limit and size["switches"] <= MAX_INLINE_SWITCHES:
        return lambda text, seq: mask_in_force(text, seq, {term: list(at) for term, at in switches.items()})
    return TermIndex(term_log.sparkSession, list(switches), switches).masked_at


def replay_ok_messages(ok: DataFrame, block_log: DataFrame, term_log: DataFrame, width: int | None = None) -> DataFrame:
    """The replay on decoded ok messages ``seq, ts, sender, receiver, text``."""
    kept = kept_at_arrival(ok, block_log, width).where(~F.col("was_blocked")).drop("was_blocked")
    return masked_at_arrival(kept, term_log, width).select(*DELIVERED_COLUMNS)


def masked_at_arrival(kept: DataFrame, term_log: DataFrame, width: int | None = None) -> DataFrame:
    """Messages with their ``text`` masked by the terms in force when each arrived."""
    in_force = _masking_in_force(term_log)
    if in_force is not None:
        return kept.withColumn("text", in_force(F.col("text"), F.col("seq")))

    # Both the term lookup and the final masking read the kept messages.
    kept = materialize(kept)
    probes = _replay_probes(kept, term_log)
    width = width or bucket_width(kept.select("seq"))
    flags = asof_latest(probes, key_updates(term_log), by=["key"], width=width, carry=["value"], out="__flag")
    active = (flags.where(F.col("__flag.value") == ACTIVE_FLAG)
              .groupBy("seq").agg(F.array_sort(F.collect_list("key")).alias("__terms")))
    return (kept.join(active, on="seq", how="left")
            .withColumn("text", F.when(F.col("__terms").isNull(), F.col("text"))
                        .otherwise(mask_with(F.col("text"), F.col("__terms")))).drop("__terms"))


def moderate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay: drop and mask each message by the rules in force when it arrived."""
    return moderate_asof_frames(_records(spark, data_dir), _block_log(spark, data_dir), _term_log(spark, data_dir))


def _outcome(blocked: str) -> Column:
    return F.when(F.col(blocked), F.lit("blocked")).otherwise(F.lit("delivered"))


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose outcome at arrival differs from their outcome under today's rules.

    Both sets of rules judge a message in the row that holds it, so the two outcomes need
    no join.
    """
    rules = _rules(spark, data_dir)
    ok = decoded_messages(_records(spark, data_dir)).where(F.col("status") == OK).drop("status")
    judged = lookup_blocks(kept_at_arrival(ok, _block_log(spark, data_dir)), rules.blocks, rules.broadcast_blocks).select(
        "seq", "was_blocked", F.col("block_seq").isNotNull().alias("is_blocked"), "text")
    # Messages that both drop have no outcome to compare.
    judged = judged.where(~F.col("was_blocked") | ~F.col("is_blocked"))
    then = masked_at_arrival(judged.withColumn("original", F.col("text")), _term_log(spark, data_dir)).withColumnRenamed("text", "then")
    both = rules.masked(then, src="original", dst="now").select(
        "seq", "was_blocked", "is_blocked", F.when(~F.col("was_blocked"), F.col("then")).alias("asof_text"),
        F.when(~F.col("is_blocked"), F.col("now")).alias("current_text"))
    differs = (F.col("was_blocked") != F.col("is_blocked")) | ~F.col("asof_text").eqNullSafe(F.col("current_text"))
    return both.where(differs).select("seq", _outcome("was_blocked").alias("asof_outcome"),
                                      _outcome("is_blocked").alias("current_outcome"), "asof_text", "current_text")


def remask_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered history (as judged at arrival) re-masked with today's terms."""
    rules = _rules(spark, data_dir)
    return rules.masked(moderate_asof(spark, data_dir)).select("seq", "text")


def remask_stored_history(history: BatchVersionedTable, rules: Rules) -> None:
    """Overwrite a stored delivered history with its text masked by today's terms.

    The redacted rows become the table's next version in one commit; readers see
    either the old text or the new one.
    """
    version = history.latest_version()
    if version is not None:
        history.commit(rules.masked(history.read()).select(*history.read().columns), version + 1)


# ------------------------------------------------ reference SQL (DuckDB)

MODERATE_ASOF_SQL = REPLAY_VIEWS + """
SELECT seq, ts, sender, receiver, text FROM asof_delivered"""

RULE_DRIFT_SQL = REPLAY_VIEWS + """
SELECT o.seq,
       CASE WHEN a.seq IS NULL THEN 'blocked' ELSE 'delivered' END AS asof_outcome,
       CASE WHEN d.seq IS NULL THEN 'blocked' ELSE 'delivered' END AS current_outcome,
       a.text AS asof_text, d.text AS current_text
FROM okm o LEFT JOIN asof_delivered a ON a.seq = o.seq LEFT JOIN delivered d ON d.seq = o.seq
WHERE (a.seq IS NULL) <> (d.seq IS NULL)
   OR (a.seq IS NOT NULL AND d.seq IS NOT NULL AND a.text IS DISTINCT FROM d.text)"""

REMASK_DELIVERED_SQL = REPLAY_VIEWS + f"""
SELECT seq, {mask_sql('text', '(SELECT terms FROM term_list)')} AS text FROM asof_delivered"""
