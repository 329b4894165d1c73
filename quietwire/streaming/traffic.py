"""Streaming jobs over the message log: de-duplication, live counts, bursts, sessions.

All of them drop repeated ``seq`` values with streaming state before
counting, so a copy that arrives much later (or after a restart) is never
counted twice.  None of them uses a watermark to drop late records: a late
record is counted in the window (or session) of its own timestamp.  The
state lives in the query's checkpoint (RocksDB when the session has not
chosen a provider) and restarts resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietwire.operators.wire import OK, decode_records
from quietwire.plans.sql_views import ALL_VIEWS
from quietwire.session import new_work_dir
from quietwire.sources import MESSAGE_LOG_SCHEMA, stream_message_log, table_path
from quietwire.sources.logs import MESSAGE_LOG
from quietwire.sources.versioned import BatchVersionedTable, use_rocksdb_state

WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT, ok BIGINT"
BURST_SCHEMA = "window_start TIMESTAMP, sender STRING, messages BIGINT"
SESSION_SCHEMA = "sender STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT"


def _fresh_records(spark: SparkSession, messages: str, max_files_per_trigger: int | None) -> DataFrame:
    use_rocksdb_state(spark)
    return stream_message_log(spark, messages, max_files_per_trigger=max_files_per_trigger).dropDuplicates(["seq"])


def _start(frame: DataFrame, per_batch, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ de-duplication


def run_dedup_stream(spark: SparkSession, messages: str, output: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each log position once to ``output`` (exactly-once file sink)."""
    fresh = _fresh_records(spark, messages, max_files_per_trigger)
    writer = (fresh.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicate the message log as a stream; return the emitted records."""
    work = new_work_dir(spark, "dedup-stream")
    run_dedup_stream(spark, table_path(data_dir, MESSAGE_LOG), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(f"{work}/out")


# ------------------------------------------------------------ five-minute counts


def run_traffic_windows(spark: SparkSession, messages: str, table: str, checkpoint: str,
                        minutes: int = 5, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain per-window record and ok counts in a stored table, late records included."""
    fresh = _fresh_records(spark, messages, max_files_per_trigger)
    status = decode_records(fresh).select("ts", "status")
    counts = status.groupBy(F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("status") == OK).alias("ok"))
    store = BatchVersionedTable(spark, table, WINDOW_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "records", "ok")
        store.upsert(rows, ["window_start"], batch_id)

    return _start(counts, per_batch, checkpoint, "update", available_now)


def traffic_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live five-minute message counts; return the stored table once the log is drained."""
    work = new_work_dir(spark, "traffic-windows")
    run_traffic_windows(spark, table_path(data_dir, MESSAGE_LOG), f"{work}/table",
                        f"{work}/checkpoint").awaitTermination()
    return BatchVersionedTable(spark, f"{work}/table", WINDOW_SCHEMA).read()


# ------------------------------------------------------------ bursts


def _ok_senders(fresh: DataFrame) -> DataFrame:
    return decode_records(fresh).where((F.col("status") == OK) & F.col("sender").isNotNull()).select("ts", "sender")


def run_burst_alerts(spark: SparkSession, messages: str, table: str, alerts: str, checkpoint: str,
                     threshold: int = 3, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert when a sender reaches ``threshold`` ok messages within one UTC minute.

    The stored table holds every (minute, sender) at or over the threshold
    with its current count; each batch appends the pairs that crossed it for
    the first time to ``alerts`` (one folder per batch, replaced on retry).
    """
    fresh = _fresh_records(spark, messages, max_files_per_trigger)
    counts = _ok_senders(fresh).groupBy(F.window("ts", "1 minute").alias("w"), "sender").agg(
        F.count(F.lit(1)).alias("messages"))
    store = BatchVersionedTable(spark, table, BURST_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        hot = (batch.where(F.col("messages") >= threshold)
               .select(F.col("w.start").alias("window_start"), "sender", "messages")).persist()
        try:
            new = store.upsert(hot, ["window_start", "sender"], batch_id)
            new.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")
        finally:
            hot.unpersist()

    return _start(counts, per_batch, checkpoint, "update", available_now)


def burst_senders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders with at least 3 ok messages in one UTC minute; return the final table."""
    work = new_work_dir(spark, "bursts")
    run_burst_alerts(spark, table_path(data_dir, MESSAGE_LOG), f"{work}/table", f"{work}/alerts",
                     f"{work}/checkpoint").awaitTermination()
    return BatchVersionedTable(spark, f"{work}/table", BURST_SCHEMA).read()


# ------------------------------------------------------------ sessions


def run_sender_sessions(spark: SparkSession, messages: str, table: str, checkpoint: str,
                        gap_minutes: int = 30, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain each sender's activity sessions (split by ``gap_minutes`` of silence).

    Messages exactly the gap apart belong to different sessions, while a session
    window joins them; its gap is therefore a microsecond shorter.

    Session windows merge when a late record bridges two sessions, so the
    query runs in complete mode and each batch replaces the stored table
    with the current sessions.
    """
    fresh = _fresh_records(spark, messages, max_files_per_trigger)
    sessions = _ok_senders(fresh).groupBy("sender", F.session_window("ts", f"{gap_minutes * 60_000_000 - 1} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("messages"))
    store = BatchVersionedTable(spark, table, SESSION_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch.select("sender", F.col("s.start").alias("session_start"),
                                  (F.col("s.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"), "messages"),
                     batch_id)

    return _start(sessions, per_batch, checkpoint, "complete", available_now)


def sender_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sender activity sessions; return the stored table once the log is drained."""
    work = new_work_dir(spark, "sessions")
    run_sender_sessions(spark, table_path(data_dir, MESSAGE_LOG), f"{work}/table",
                        f"{work}/checkpoint").awaitTermination()
    return BatchVersionedTable(spark, f"{work}/table", SESSION_SCHEMA).read()


# ------------------------------------------------ reference SQL (DuckDB)

DEDUP_STREAM_SQL = ALL_VIEWS + """
SELECT seq, ts, key, value FROM ml"""

TRAFFIC_WINDOWS_STREAM_SQL = ALL_VIEWS + """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(ts) / 300) * 300 + 300) AS window_end,
       count(*) AS records, count(*) FILTER (WHERE status = 'ok') AS ok
FROM messages GROUP BY 1, 2"""

BURST_SENDERS_STREAM_SQL = ALL_VIEWS + """
SELECT date_trunc('minute', ts) AS window_start, sender, count(*) AS messages
FROM okm WHERE sender IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3"""

SENDER_SESSIONS_STREAM_SQL = ALL_VIEWS + """,
g AS (SELECT sender, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY sender ORDER BY ts, seq) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY sender ORDER BY ts, seq) >= INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS starts
      FROM okm WHERE sender IS NOT NULL),
n AS (SELECT *, sum(starts) OVER (PARTITION BY sender ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sender, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM n GROUP BY sender, sid"""
