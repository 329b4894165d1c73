"""The moderation job and the jobs that look at its decisions.

``moderate`` is the service's query as one DataFrame plan: de-duplicate the
raw log by ``seq``, decode, keep the decodable messages, drop those whose
receiver has blocked the sender, mask forbidden terms in the rest.  With a
broadcastable block list the only shuffle of messages is the
de-duplication; everything after it runs in one stage.

Each ``name(spark, data_dir)`` function below runs one job over the three
logs in ``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quietwire.functions import count_char
from quietwire.functions.time import utc_day, utc_hour, utc_hour_of_day
from quietwire.operators.blocking import drop_blocked, keep_blocked, lookup_blocks
from quietwire.operators.changelog import latest_by_key
from quietwire.operators.masking import mask_column, ranked_terms
from quietwire.operators.records import distinct_records
from quietwire.operators.wire import REJECTED, decode_messages, decode_records, encode_messages, ok_messages, reject_records
from quietwire.plans.rules import Rules, load_rules
from quietwire.plans.sql_views import ALL_VIEWS, MODERATION_VIEWS, mask_sql, stars_sql
from quietwire.session import materialize
from quietwire.sources import read_message_log, table_path
from quietwire.sources.logs import BLOCK_LOG, MESSAGE_LOG, TERM_LOG, read_changelog

DELIVERED_COLUMNS = ["seq", "ts", "sender", "receiver", "text"]


# ---------------------------------------------------------------- operators


def decoded_messages(records: DataFrame, on_error: str = "keep") -> DataFrame:
    """One decoded row per distinct ``seq``: ``seq, ts, sender, receiver, text, status``."""
    return decode_messages(distinct_records(records), on_error)


def moderate(records: DataFrame, rules: Rules, on_error: str = "keep",
             received: Observation | None = None, delivered: Observation | None = None,
             dedup: bool = True) -> DataFrame:
    """Delivered messages: ``seq, ts, sender, receiver, text`` with terms masked.

    ``received`` and ``delivered`` are optional taps: they count the rows
    entering and leaving the filter without changing them.  ``dedup=False``
    skips the removal of repeated ``seq`` values, for callers (such as the
    streaming job) that have already removed them.
    """
    rows = distinct_records(records) if dedup else records
    return moderate_decoded(decode_messages(rows, on_error), rules, received, delivered)


def partition_column(df: DataFrame) -> list[str]:
    """``partition`` for records that are numbered within partitions, else nothing."""
    return [c for c in df.columns if c == "partition"]


def moderate_decoded(decoded: DataFrame, rules: Rules, received: Observation | None = None,
                     delivered: Observation | None = None) -> DataFrame:
    """The filter and the masking on already decoded rows (with a ``status`` column)."""
    place = partition_column(decoded)
    ok = ok_messages(decoded).select("seq", "ts", "sender", "receiver", "text", *place)
    if received is not None:
        ok = ok.observe(received, F.count(F.lit(1)).alias("records"))
    kept = drop_blocked(ok, rules.blocks, rules.broadcast_blocks)
    if place:
        kept = kept.withColumn("__id", F.struct("partition", "seq"))
    out = rules.masked(kept, id_col="__id" if place else "seq").select(*DELIVERED_COLUMNS, *place)
    if delivered is not None:
        out = out.observe(delivered, F.count(F.lit(1)).alias("records"))
    return out


def blocked(records: DataFrame, rules: Rules) -> DataFrame:
    """The ok messages a block drops, with the key, reason and seq of the rule."""
    ok = ok_messages(decoded_messages(records)).drop("status", "text")
    return keep_blocked(ok, rules.blocks, rules.broadcast_blocks).select(
        "seq", "ts", "sender", "receiver", "block_key", "block_reason", "block_seq")


def outcomes(records: DataFrame, rules: Rules) -> DataFrame:
    """Every ok message with its block lookup and masked text (null when blocked)."""
    ok = ok_messages(decoded_messages(records)).drop("status")
    looked = lookup_blocks(ok, rules.blocks, rules.broadcast_blocks)
    is_blocked = F.col("block_seq").isNotNull()
    flagged = (looked.withColumn("is_blocked", is_blocked)
               .withColumn("__deliverable", F.when(~is_blocked, F.col("text"))))
    return rules.masked(flagged, src="__deliverable", dst="masked").drop("__deliverable")


# ------------------------------------------------------------ batch jobs


def run_moderation(spark: SparkSession, message_log: str, block_log: str, term_log: str,
                   output: str, rejects: str | None = None, on_error: str = "quarantine",
                   fmt: str = "parquet") -> dict[str, int]:
    """The batch moderation job: write delivered rows (and quarantined records).

    ``on_error="quarantine"`` writes undecodable records to ``rejects``;
    ``"fail"`` stops at the first one.  The output folder is replaced, so a
    rerun produces the same rows.  Returns the tap counts.
    """
    records = read_message_log(spark, message_log)
    rules = load_rules(read_changelog(spark, block_log), read_changelog(spark, term_log))
    received, delivered = Observation("received"), Observation("delivered")
    mode = "fail" if on_error == "fail" else "keep"
    out = moderate(records, rules, mode, received, delivered)
    out.write.format(fmt).mode("overwrite").save(output)
    if on_error == "quarantine":
        if rejects is None:
            raise ValueError("quarantine mode needs a rejects folder")
        distinct_records(reject_records(records)).write.format(fmt).mode("overwrite").save(rejects)
    return {"received": received.get["records"], "delivered": delivered.get["records"]}


#: The outputs of :func:`batch_outputs`.
PUBLISHED = {"filtered": "seq BIGINT, sender STRING, receiver STRING, text STRING",
             "rejects": "seq BIGINT, key BINARY, value BINARY, status STRING"}


def batch_outputs(records: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """A batch's moderated messages and its rejects, to be shown to readers in one step.

    The records are decoded once, and stored for both.  Publish the same tables again after
    a failure: what was finished is then kept.
    """
    rejected = F.col("status").isin(*REJECTED)
    decoded = materialize(decode_records(distinct_records(records)).withColumn("value", F.when(rejected, F.col("value"))))
    return {"filtered": moderate_decoded(decoded, rules).select("seq", "sender", "receiver", "text"),
            "rejects": decoded.where(rejected).select("seq", "key", "value", "status")}


def _rules(spark: SparkSession, data_dir: str) -> Rules:
    return load_rules(read_changelog(spark, table_path(data_dir, BLOCK_LOG)),
                      read_changelog(spark, table_path(data_dir, TERM_LOG)))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(data_dir, MESSAGE_LOG))


def moderate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blocked messages and mask forbidden terms, against the final rules."""
    return moderate(_records(spark, data_dir), _rules(spark, data_dir))


def decode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record decoded, with its validation status."""
    return decoded_messages(_records(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table: undecodable records with their bytes unchanged."""
    return distinct_records(reject_records(_records(spark, data_dir)))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per decode status."""
    return (decoded_messages(_records(spark, data_dir))
            .groupBy("status").agg(F.count(F.lit(1)).alias("records")))


def encode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ok messages turned back into keyed JSON records."""
    return encode_messages(ok_messages(decoded_messages(_records(spark, data_dir))))


def block_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current block list: last update per key wins, null deletes."""
    return latest_by_key(read_changelog(spark, table_path(data_dir, BLOCK_LOG)))


def term_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current flag of every term: last update per term wins, null deletes."""
    return latest_by_key(read_changelog(spark, table_path(data_dir, TERM_LOG)))


def active_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms flagged exactly ``yes``, in masking order, with their mask length."""
    return ranked_terms(term_snapshot(spark, data_dir))


def mask_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok message masked with the active terms, ignoring blocks."""
    ok = ok_messages(decoded_messages(_records(spark, data_dir)))
    masked = _rules(spark, data_dir).masked(ok, dst="masked")
    return masked.select("seq", F.col("masked").alias("text"),
                         F.when(F.col("text").isNotNull(), F.col("masked") != F.col("text")).alias("changed"))


def most_updated_term(term_log: DataFrame) -> str | None:
    """The non-null term with the most distinct seq (ties: smallest in UTF-8 bytes)."""
    per_term = (term_log.where(F.col("key").isNotNull()).groupBy("key")
                .agg(F.count_distinct("seq").alias("n")))
    row = per_term.orderBy(F.col("n").desc(), F.col("key")).select("key").first()
    return None if row is None else row["key"]


def mask_one(messages: DataFrame, term: str) -> DataFrame:
    """Mask one literal term, whatever its flag: ``seq, text``."""
    return messages.select("seq", mask_column(F.col("text"), [term]).alias("text"))


def mask_one_term(spark: SparkSession, data_dir: str, term: str | None = None) -> DataFrame:
    """Mask a single given term in every ok message (the fold's single step)."""
    if term is None:
        term = most_updated_term(read_changelog(spark, table_path(data_dir, TERM_LOG)))
    ok = ok_messages(decoded_messages(_records(spark, data_dir)))
    if term is None:
        return ok.select("seq", "text")
    return mask_one(ok, term)


def block_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok message with its block key and current block reason."""
    ok = ok_messages(decoded_messages(_records(spark, data_dir))).drop("status")
    rules = _rules(spark, data_dir)
    return lookup_blocks(ok, rules.blocks, rules.broadcast_blocks).select(
        "seq", "sender", "receiver", "block_key", "block_reason")


def blocked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages moderation drops, with the blocking rule."""
    return blocked(_records(spark, data_dir), _rules(spark, data_dir))


def tap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages entering and leaving the filter, counted by taps on the plan."""
    received, delivered = Observation("received"), Observation("delivered")
    out = moderate(_records(spark, data_dir), _rules(spark, data_dir),
                   received=received, delivered=delivered)
    out.write.format("noop").mode("overwrite").save()
    rows = [("received", received.get["records"]), ("delivered", delivered.get["records"])]
    return spark.createDataFrame(rows, "tap STRING, records BIGINT")


def moderation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per ok message, with the asterisks masking added; no text."""
    o = outcomes(_records(spark, data_dir), _rules(spark, data_dir))
    stars = F.when(~F.col("is_blocked"), count_char(F.col("masked"), "*") - count_char(F.col("text"), "*"))
    return o.select("seq", "ts", "sender", "receiver",
                    F.when(F.col("is_blocked"), F.lit("blocked")).otherwise(F.lit("delivered")).alias("outcome"),
                    stars.cast("int").alias("stars_added"))


def filtered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moderated output in wire form: ``seq, key, value`` (JSON)."""
    return encode_messages(moderate_batch(spark, data_dir))


def write_filtered_records(records: DataFrame, output: str, fmt: str = "parquet") -> None:
    """Append moderated records to an output log without duplicating a rerun.

    Rows whose ``seq`` is already in the output are skipped, so running the
    job again over the same input adds nothing.  Only the part of the output
    inside the new records' ``seq`` range is read, which file and row-group
    statistics narrow down for an append-ordered log.
    """
    spark = records.sparkSession
    try:
        existing = spark.read.format(fmt).load(output).select("seq")
    except AnalysisException:
        existing = None
    fresh = records
    if existing is not None:
        bounds = records.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if bounds["lo"] is not None:
            overlap = existing.where(F.col("seq").between(bounds["lo"], bounds["hi"]))
            fresh = records.join(overlap, on="seq", how="left_anti")
    fresh.write.format(fmt).mode("append").save(output)


def with_hour(delivered: DataFrame) -> DataFrame:
    return delivered.withColumn("hour", utc_hour(F.col("ts")))


def filtered_export_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderated messages with the UTC hour of their own timestamp."""
    return with_hour(moderate_batch(spark, data_dir))


def write_hourly_export(delivered: DataFrame, output: str, fmt: str = "parquet",
                        partitions: int | None = None, hours: Iterable[datetime] = ()) -> None:
    """Write into ``date=.../hour_of_day=...`` folders, replacing only the hours covered.

    Covered are the hours present in ``delivered`` and those in ``hours`` (UTC starts of
    hours).  A rerun names the hours it covers, so that one without any message left
    is emptied too.

    Rows are range-partitioned by (hour, seq) first: each task writes one or
    a few neighbouring hours, a busy hour is split over several tasks, and
    the number of files per hour stays bounded.
    """
    spark = delivered.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (with_hour(delivered)
            .withColumn("date", utc_day(F.col("ts")))
            .withColumn("hour_of_day", utc_hour_of_day(F.col("ts"))))
    (rows.repartitionByRange(n, "hour", "seq").write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "hour_of_day").save(output))
    covered = set(hours)
    if covered:
        filled = {(str(r["date"]), r["hour_of_day"]) for r in rows.select("date", "hour_of_day").distinct().collect()}
        empty = rows.drop("date", "hour_of_day").limit(0)
        for hour in covered:
            if (f"{hour:%Y-%m-%d}", hour.hour) not in filled:
                empty.write.format(fmt).mode("overwrite").save(f"{output}/date={hour:%Y-%m-%d}/hour_of_day={hour.hour}")


# ------------------------------------------------ reference SQL (DuckDB)

DECODE_MESSAGES_SQL = ALL_VIEWS + """
SELECT seq, ts, sender, receiver, text, status FROM messages"""

MESSAGE_REJECTS_SQL = ALL_VIEWS + """
SELECT seq, ts, key, value, status FROM messages
WHERE status IN ('malformed', 'unknown_field', 'bad_type')"""

REJECT_COUNTS_SQL = ALL_VIEWS + """
SELECT status, count(*) AS records FROM messages GROUP BY status"""

BLOCK_SNAPSHOT_SQL = ALL_VIEWS + """
SELECT key, value, seq FROM block_snapshot"""

TERM_SNAPSHOT_SQL = ALL_VIEWS + """
SELECT key, value, seq FROM term_snapshot"""

ACTIVE_TERMS_SQL = ALL_VIEWS + """
SELECT term, position, mask_length FROM active_terms"""

MASK_MESSAGES_SQL = ALL_VIEWS + f"""
SELECT seq, masked AS text, CASE WHEN text IS NULL THEN NULL ELSE masked <> text END AS changed
FROM (SELECT seq, text, {mask_sql('text', '(SELECT terms FROM term_list)')} AS masked
      FROM messages WHERE status = 'ok')"""

MASK_ONE_TERM_SQL = ALL_VIEWS + f""",
one AS (
  SELECT coalesce(list(key), []) AS terms FROM (
    SELECT key FROM term_log WHERE key IS NOT NULL GROUP BY key
    ORDER BY count(DISTINCT seq) DESC, key LIMIT 1)
)
SELECT seq, {mask_sql('text', '(SELECT terms FROM one)')} AS text FROM messages WHERE status = 'ok'"""

MODERATE_BATCH_SQL = MODERATION_VIEWS + """
SELECT seq, ts, sender, receiver, text FROM delivered"""

BLOCK_LOOKUP_SQL = MODERATION_VIEWS + """
SELECT o.seq, o.sender, o.receiver, o.block_key, b.value AS block_reason
FROM okm o LEFT JOIN block_snapshot b ON b.key = o.block_key"""

BLOCKED_MESSAGES_SQL = MODERATION_VIEWS + """
SELECT seq, ts, sender, receiver, block_key, block_reason, block_seq FROM blocked"""

TAP_COUNTS_SQL = MODERATION_VIEWS + """
SELECT 'received' AS tap, (SELECT count(*) FROM okm) AS records
UNION ALL SELECT 'delivered', (SELECT count(*) FROM delivered)"""

MODERATION_AUDIT_SQL = MODERATION_VIEWS + f"""
SELECT o.seq, o.ts, o.sender, o.receiver,
       CASE WHEN d.seq IS NULL THEN 'blocked' ELSE 'delivered' END AS outcome,
       CAST(CASE WHEN d.seq IS NOT NULL THEN {stars_sql('d.text')} - {stars_sql('o.text')} END AS INTEGER)
         AS stars_added
FROM okm o LEFT JOIN delivered d ON d.seq = o.seq"""

FILTERED_EXPORT_HOURLY_SQL = MODERATION_VIEWS + """
SELECT seq, ts, sender, receiver, text, date_trunc('hour', ts) AS hour FROM delivered"""
