"""Jobs over the rule changelogs alone: time travel, history, intervals, exports, checks.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns one job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietwire.functions import ascii_lower, has_colon, key_receiver, key_sender
from quietwire.functions.time import utc_day
from quietwire.operators.changelog import key_updates, latest_by_key, median_seq, state_intervals, with_prior_state
from quietwire.operators.masking import ACTIVE_FLAG
from quietwire.operators.masking import ranked_terms
from quietwire.operators.ordered import asof_latest, bucket_width, running_max_before
from quietwire.operators.records import distinct_records
from quietwire.operators.snapshot_table import SnapshotTable
from quietwire.plans.sql_views import ALL_VIEWS, intervals_sql, median_seq_sql, snapshot_at_sql
from quietwire.session import materialize, new_work_dir
from quietwire.sources import table_path
from quietwire.sources.logs import BLOCK_LOG, MESSAGE_LOG, TERM_LOG, read_changelog, read_message_log


def _block_log(spark, data_dir):
    return read_changelog(spark, table_path(data_dir, BLOCK_LOG))


def _term_log(spark, data_dir):
    return read_changelog(spark, table_path(data_dir, TERM_LOG))


# ------------------------------------------------------------ time travel


def block_snapshot_asof(spark: SparkSession, data_dir: str, bound: int | None = None) -> DataFrame:
    """The block list as it stood at log position ``bound`` (default: the median seq)."""
    log = _block_log(spark, data_dir)
    if bound is None:
        bound = median_seq(log)
    return latest_by_key(log, bound if bound is not None else -(1 << 62))


def term_snapshot_asof(spark: SparkSession, data_dir: str, bound: int | None = None) -> DataFrame:
    """The term flags as they stood at log position ``bound`` (default: the median seq)."""
    log = _term_log(spark, data_dir)
    if bound is None:
        bound = median_seq(log)
    return latest_by_key(log, bound if bound is not None else -(1 << 62))


def rule_snapshot_merge(spark: SparkSession, data_dir: str, pieces: int = 3,
                        table_dir: str | None = None) -> DataFrame:
    """Keep both rule snapshots up to date by merging changelog batches.

    Starts from the snapshots at each log's median seq, then merges every
    later update in ``pieces`` seq ranges, newest range first, and finally
    merges the newest range again to show that a repeated batch changes
    nothing.  Returns the live rows of the stored table.
    """
    table = SnapshotTable(spark, table_dir or new_work_dir(spark, "rule-snapshots"))
    logs = {"block": _block_log(spark, data_dir), "term": _term_log(spark, data_dir)}
    bounds = {name: median_seq(log) for name, log in logs.items()}
    start = None
    for name, log in logs.items():
        part = latest_by_key(log, bounds[name], keep_deletes=True).withColumn("log", F.lit(name))
        start = part if start is None else start.unionByName(part)
    table.merge(start)
    later = None
    for name, log in logs.items():
        rows = log.withColumn("log", F.lit(name))
        if bounds[name] is not None:
            rows = rows.where(F.col("seq") > F.lit(bounds[name]))
        later = rows if later is None else later.unionByName(rows)
    later = later.select("log", "key", "value", "seq")
    # Any split points will do for batching; approximate ones keep the summary small.
    edges = later.approxQuantile("seq", [i / pieces for i in range(1, pieces)], 0.01) if pieces > 1 else []
    edges = sorted(set(edges))
    ranges, lo = [], None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        ranges.append(cond)
        lo = hi
    for cond in reversed(ranges):
        table.merge(later.where(cond))
    table.merge(later.where(ranges[-1]))
    return table.live()


# ------------------------------------------------------------ history


def block_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block key: updates, blocks, unblocks, first and last seq, and whether blocked now."""
    u = key_updates(_block_log(spark, data_dir))
    return u.groupBy("key").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count("value").alias("blocks"),
        F.count_if(F.col("value").isNull()).alias("unblocks"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.col("value").isNotNull(), "seq").alias("is_blocked"))


def term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: updates, activations, on/off flips (from inactive) and whether active now."""
    log = _term_log(spark, data_dir)
    u = key_updates(log)
    flagged = with_prior_state(u, F.coalesce(F.col("value") == ACTIVE_FLAG, F.lit(False)),
                               bucket_width(log.select("seq")))
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("value") == ACTIVE_FLAG).alias("activations"),
        F.count_if(F.col("state") != F.col("prior_state")).alias("flips"),
        F.max_by(F.col("state"), "seq").alias("is_active"))


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of log positions during which each key was blocked."""
    log = _block_log(spark, data_dir)
    return state_intervals(key_updates(log), F.col("value").isNotNull(),
                           bucket_width(log.select("seq")), with_reason=True)


def term_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of log positions during which each term was forbidden."""
    log = _term_log(spark, data_dir)
    return state_intervals(key_updates(log), F.coalesce(F.col("value") == ACTIVE_FLAG, F.lit(False)),
                           bucket_width(log.select("seq")))


# ------------------------------------------------------------ exports


def split_blocks(snapshot: DataFrame, require_parts: bool = True) -> DataFrame:
    """``receiver, sender, key`` of block keys split at the first colon."""
    rows = snapshot.where(has_colon(F.col("key"))).select(
        key_receiver(F.col("key")).alias("receiver"), key_sender(F.col("key")).alias("sender"), "key")
    if require_parts:
        rows = rows.where((F.col("receiver") != "") & (F.col("sender") != ""))
    return rows


def block_lists_by_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiver's current blocked senders, sorted by UTF-8 bytes.

    The list of one receiver is the row itself, so it is gathered in one
    group; partial aggregation keeps the shuffle to one list per task.
    """
    pairs = split_blocks(latest_by_key(_block_log(spark, data_dir)), require_parts=False)
    return (pairs.groupBy("receiver").agg(F.array_sort(F.collect_set("sender")).alias("senders"))
            .withColumn("n", F.size("senders").cast("long")))


def receiver_block_lists_asof(spark: SparkSession, data_dir: str, bound: int | None = None) -> DataFrame:
    """Each receiver's blocked senders as they stood at log position ``bound``.

    Same shape as :func:`block_lists_by_receiver`; ``bound`` defaults to the
    median distinct seq of the block log.
    """
    log = _block_log(spark, data_dir)
    if bound is None:
        bound = median_seq(log)
    snapshot = latest_by_key(log, bound if bound is not None else -(1 << 62))
    pairs = split_blocks(snapshot, require_parts=False)
    return (pairs.groupBy("receiver").agg(F.array_sort(F.collect_set("sender")).alias("senders"))
            .withColumn("n", F.size("senders").cast("long")))


def mutual_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct users who currently block each other.

    The reverse key is looked up as a whole: with colons in names it may split
    elsewhere than at the names' border.
    """
    snapshot = latest_by_key(_block_log(spark, data_dir))
    edges = split_blocks(snapshot).select(
        "receiver", "sender", F.concat_ws(":", "sender", "receiver").alias("key"))
    both = edges.join(snapshot.select("key"), on="key", how="left_semi").where(F.col("receiver") != F.col("sender"))
    return both.select(F.least("receiver", "sender").alias("user_a"), F.greatest("receiver", "sender").alias("user_b")).distinct()


def top_blocked_senders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` senders blocked by the most receivers right now.

    Each snapshot key is one (receiver, sender) pair, so counting keys per
    sender counts distinct receivers.
    """
    pairs = split_blocks(latest_by_key(_block_log(spark, data_dir)), require_parts=False).where(
        F.col("sender") != "")
    counts = pairs.groupBy("sender").agg(F.count(F.lit(1)).alias("receivers"))
    top = counts.orderBy(F.col("receivers").desc(), F.col("sender").asc()).limit(k)
    w = Window.orderBy(F.col("receivers").desc(), F.col("sender").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender", "receivers")


def shadowed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active terms that contain an earlier active term (ASCII case ignored).

    Pairs are found with an equi-join: every substring of each term's folded
    form is looked up among the folded terms, so no pair of terms is
    compared unless one really contains the other.
    """
    terms = (ranked_terms(latest_by_key(_term_log(spark, data_dir)))
             .where(F.col("term") != "").withColumn("folded", ascii_lower(F.col("term"))))
    n = F.length("folded")
    subs = (terms.select("term", "position", "folded",
                         F.explode(F.sequence(F.lit(1), n)).alias("start"))
            .select("term", "position", "folded", "start",
                    F.explode(F.sequence(F.lit(1), n - F.col("start") + 1)).alias("len"))
            .select(F.col("term").alias("v"), F.col("position").alias("v_pos"),
                    F.substring(F.col("folded"), F.col("start"), F.col("len")).alias("piece"))
            .distinct())
    inner = terms.select(F.col("term").alias("u"), F.col("position").alias("u_pos"), F.col("folded").alias("piece"))
    return (subs.join(inner, on="piece")
            .where((F.col("u_pos") < F.col("v_pos")) & (F.col("u") != F.col("v")))
            .select(F.col("v").alias("term"), F.col("u").alias("shadowed_by"), F.col("v_pos").alias("position")))


# ------------------------------------------------------------ validation


def block_key_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block updates whose key cannot be a clean ``receiver:sender`` pair."""
    k = F.col("key")
    colons = F.length(k) - F.length(F.replace(k, F.lit(":"), F.lit("")))
    problem = (F.when(k.isNull(), F.lit("null_key"))
               .when(~has_colon(k), F.lit("no_colon"))
               .when(k.rlike(r"^[ \t\r\n]|[ \t\r\n]$"), F.lit("padded"))
               .when(k.startswith(":") | k.endswith(":"), F.lit("empty_part"))
               .when(colons > 1, F.lit("many_colons")))
    flagged = _block_log(spark, data_dir).withColumn("problem", problem).where(F.col("problem").isNotNull())
    return distinct_records(flagged).select("seq", "key", "value", "problem")


def term_flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term flags that look like yes or no but are neither exactly."""
    v = F.col("value")
    rows = _term_log(spark, data_dir).where(
        F.col("key").isNotNull() & v.isNotNull() & ~v.isin("yes", "no"))
    kind = F.when(ascii_lower(F.btrim(v, F.lit(" "))) == "yes", F.lit("near_yes")).otherwise(F.lit("other"))
    return distinct_records(rows.withColumn("kind", kind)).select("seq", "key", "value", "kind")


# ------------------------------------------------ reference SQL (DuckDB)

BLOCK_SNAPSHOT_ASOF_SQL = f"""
SELECT key, value, seq FROM ({snapshot_at_sql('block_log', median_seq_sql('block_log'))})"""

TERM_SNAPSHOT_ASOF_SQL = f"""
SELECT key, value, seq FROM ({snapshot_at_sql('term_log', median_seq_sql('term_log'))})"""

RULE_SNAPSHOT_MERGE_SQL = f"""
SELECT 'block' AS log, key, value, seq FROM ({snapshot_at_sql('block_log', '9223372036854775807')})
UNION ALL
SELECT 'term' AS log, key, value, seq FROM ({snapshot_at_sql('term_log', '9223372036854775807')})"""

BLOCK_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT seq, key, value FROM block_log WHERE key IS NOT NULL)
SELECT key, count(*) AS updates, count(value) AS blocks, count(*) - count(value) AS unblocks,
       min(seq) AS first_seq, max(seq) AS last_seq, arg_max(value IS NOT NULL, seq) AS is_blocked
FROM u GROUP BY key"""

TERM_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT seq, key, value FROM term_log WHERE key IS NOT NULL),
s AS (SELECT *, coalesce(value = 'yes', false) AS st FROM u),
p AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY key ORDER BY seq), false) AS prev FROM s)
SELECT key, count(*) AS updates, count(*) FILTER (WHERE value = 'yes') AS activations,
       count(*) FILTER (WHERE st <> prev) AS flips, arg_max(st, seq) AS is_active
FROM p GROUP BY key"""

BLOCK_INTERVALS_SQL = intervals_sql("block_log", "value IS NOT NULL", True)

TERM_INTERVALS_SQL = intervals_sql("term_log", "value = 'yes'", False)

_SPLIT_SQL = ALL_VIEWS + """,
split AS (
  SELECT key, split_part(key, ':', 1) AS receiver, substr(key, strpos(key, ':') + 1) AS sender
  FROM block_snapshot WHERE strpos(key, ':') > 0
)"""

BLOCK_LISTS_BY_RECEIVER_SQL = _SPLIT_SQL + """
SELECT receiver, list_sort(list(DISTINCT sender)) AS senders, CAST(count(DISTINCT sender) AS BIGINT) AS n
FROM split GROUP BY receiver"""

MUTUAL_BLOCKS_SQL = _SPLIT_SQL + """
SELECT DISTINCT least(receiver, sender) AS user_a, greatest(receiver, sender) AS user_b
FROM split
WHERE receiver <> '' AND sender <> '' AND receiver <> sender
  AND sender || ':' || receiver IN (SELECT key FROM block_snapshot)"""

TOP_BLOCKED_SENDERS_SQL = _SPLIT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY receivers DESC, sender) AS INTEGER) AS rank, sender, receivers
FROM (SELECT sender, count(DISTINCT receiver) AS receivers FROM split WHERE sender <> '' GROUP BY sender)
ORDER BY receivers DESC, sender LIMIT 100"""

SHADOWED_TERMS_SQL = ALL_VIEWS + """,
f AS (SELECT term, position,
             translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM active_terms WHERE term <> '')
SELECT v.term AS term, u.term AS shadowed_by, v.position AS position
FROM f v JOIN f u ON u.position < v.position AND u.term <> v.term AND contains(v.folded, u.folded)"""

BLOCK_KEY_ANOMALIES_SQL = """
WITH u AS (SELECT DISTINCT seq, key, value FROM block_log)
SELECT seq, key, value, problem FROM (
  SELECT seq, key, value,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN strpos(key, ':') = 0 THEN 'no_colon'
         WHEN regexp_matches(key, '^[ \\t\\r\\n]|[ \\t\\r\\n]$') THEN 'padded'
         WHEN starts_with(key, ':') OR ends_with(key, ':') THEN 'empty_part'
         WHEN length(key) - length(replace(key, ':', '')) > 1 THEN 'many_colons'
    END AS problem
  FROM u) WHERE problem IS NOT NULL"""

TERM_FLAG_ANOMALIES_SQL = """
WITH u AS (SELECT DISTINCT seq, key, value FROM term_log)
SELECT seq, key, value,
       CASE WHEN translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'yes'
            THEN 'near_yes' ELSE 'other' END AS kind
FROM u WHERE key IS NOT NULL AND value IS NOT NULL AND value NOT IN ('yes', 'no')"""


def block_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the update timestamp: blocks set, deleted, and set again after a delete.

    ``resets`` counts blocks whose previous update of the same key (by seq)
    was a delete; the first update of a key is never a reset.
    """
    log = _block_log(spark, data_dir)
    updates = log.where(F.col("key").isNotNull()).select("key", "seq", "ts", "value").distinct()
    prior = asof_latest(updates, updates.select("key", "seq", "value"), by=["key"],
                        width=bucket_width(log.select("seq")), carry=["value"], out="__prev")
    reset = F.col("value").isNotNull() & F.col("__prev").isNotNull() & F.col("__prev.value").isNull()
    return prior.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count_if(F.col("value").isNotNull()).alias("sets"),
        F.count_if(F.col("value").isNull()).alias("deletes"),
        F.count_if(reset).alias("resets"))


BLOCK_CHURN_DAILY_SQL = """
WITH u AS (SELECT DISTINCT seq, ts, key, value FROM block_log WHERE key IS NOT NULL),
p AS (SELECT *, lag(seq) OVER (PARTITION BY key ORDER BY seq) AS prev_seq,
             lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev_value FROM u)
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE value IS NOT NULL) AS sets,
       count(*) FILTER (WHERE value IS NULL) AS deletes,
       count(*) FILTER (WHERE value IS NOT NULL AND prev_seq IS NOT NULL AND prev_value IS NULL) AS resets
FROM p GROUP BY 1"""


RECEIVER_BLOCK_LISTS_ASOF_SQL = f"""
WITH snap AS ({snapshot_at_sql('block_log', median_seq_sql('block_log'))}),
split AS (
  SELECT split_part(key, ':', 1) AS receiver, substr(key, strpos(key, ':') + 1) AS sender
  FROM snap WHERE strpos(key, ':') > 0
)
SELECT receiver, list_sort(list(DISTINCT sender)) AS senders, CAST(count(DISTINCT sender) AS BIGINT) AS n
FROM split GROUP BY receiver"""


def term_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC hours during which each forbidden term was active.

    Single timestamps may lag by hours, so a log position is dated by the latest
    timestamp that the message log or the term log holds up to it.
    """
    terms = _term_log(spark, data_dir)
    messages = read_message_log(spark, table_path(data_dir, MESSAGE_LOG))
    rows = messages.select("seq", "ts", F.lit(False).alias("rule")).unionByName(
        terms.select("seq", "ts", F.lit(True).alias("rule")))
    rows = rows.groupBy("seq").agg(F.max("ts").alias("ts"), F.max("rule").alias("rule"))
    clock = materialize(
        running_max_before(rows, "ts", bucket_width(messages.select("seq"))).where("rule")
        .select("seq", F.floor(F.unix_seconds(F.greatest("ts", "prior_max")) / 3600).alias("hour")))
    # One row: the hour that intervals still open have lasted to.
    end = messages.select("ts").unionByName(terms.select("ts")).agg(
        F.floor(F.unix_seconds(F.max("ts")) / 3600).alias("now"))
    spans = (term_intervals(spark, data_dir)
             .join(clock.select(F.col("seq").alias("start_seq"), F.col("hour").alias("first")), "start_seq")
             .join(clock.select(F.col("seq").alias("end_seq"), F.col("hour").alias("last")), "end_seq", "left")
             .join(F.broadcast(end)))
    hours = F.sequence("first", F.when(F.col("end_seq").isNull(), F.col("now")).otherwise(F.col("last")))
    return (spans.select(F.col("key").alias("term"), F.explode(hours).alias("hour")).distinct()
            .withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600)))


TERM_ACTIVITY_TIMELINE_SQL = f"""
WITH i AS ({TERM_INTERVALS_SQL}),
every AS (SELECT seq, ts FROM message_log UNION ALL SELECT seq, ts FROM term_log),
clock AS (SELECT seq, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t FROM every),
dated AS (SELECT DISTINCT seq, t FROM clock)
SELECT DISTINCT i.key AS term, unnest(generate_series(
         date_trunc('hour', s.t), CASE WHEN i.end_seq IS NULL THEN (SELECT max(ts) FROM every) ELSE e.t END,
         INTERVAL 1 HOUR)) AS hour
FROM i JOIN dated s ON s.seq = i.start_seq LEFT JOIN dated e ON e.seq = i.end_seq"""
