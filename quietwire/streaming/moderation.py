"""The service's entry point: moderation of the message log as a stream.

Each micro-batch is moderated against the rule logs *as they stand when the
batch first runs*: a new block or term takes effect without a restart, in
whatever order its ``seq`` reaches the log, and rows already delivered are
never rewritten.  The files that make up both logs are recorded under the
batch id on the first attempt; a retried batch reads exactly those files, so
it sees the rules of its first attempt.  While the files stay the same, the
prepared rules are kept, and a batch without rule changes does no rule work.

Delivery is exactly-once: repeated ``seq`` values are removed by streaming
state (checkpointed with the query) that keeps intervals of seen positions, and every batch writes its own output
folder, named by the batch id and replaced on retry.  Undecodable records go
to a quarantine folder (or stop the query in fail mode), and the taps count
records received and delivered per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietwire.operators.wire import REJECTED, decode_messages, decode_records, fail_on_rejects
from quietwire.plans.moderation import MODERATE_BATCH_SQL, moderate_decoded, partition_column
from quietwire.plans.rules import Rules, load_rules
from quietwire.session import new_work_dir
from quietwire.sources import CHANGELOG_SCHEMA, MESSAGE_LOG_SCHEMA, read_changelog, stream_message_log, table_path
from quietwire.sources.logs import BLOCK_LOG, MESSAGE_LOG, TERM_LOG, read_message_log
from quietwire.sources.versioned import read_records, use_rocksdb_state, write_record
from quietwire.streaming.seen import drop_repeated_positions

RULE_FILES_SCHEMA = "block ARRAY<STRING>, term ARRAY<STRING>"
TAPS_SCHEMA = "batch BIGINT, received BIGINT, delivered BIGINT"
BatchWriter = Callable[[DataFrame, int], None]


def wire_records(delivered: DataFrame) -> DataFrame:
    """Delivered rows in the output log's form: ``seq, ts, key, value`` as bytes, and ``partition`` where there is one."""
    payload = F.to_json(F.struct("text", "receiver"), {"ignoreNullFields": "false"})
    return delivered.select("seq", "ts", F.col("sender").cast("binary").alias("key"),
                            payload.cast("binary").alias("value"), *partition_column(delivered))


def folder_writer(path: str) -> BatchWriter:
    """Writes each micro-batch to a folder of its own, replaced when the batch is retried."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_moderation(records: DataFrame, rules_of: Callable[[int], Rules], deliver: BatchWriter,
                     quarantine: BatchWriter | None, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Moderate a stream of records from any source into any sink; returns the running query.

    ``records`` has ``seq, ts, key, value`` and, where a position only counts within
    its partition, ``partition``.  ``rules_of`` gives the rules of a batch id.
    ``deliver`` and ``quarantine`` receive rows and the batch id; without
    ``quarantine`` the first undecodable record stops the query.
    """
    spark = records.sparkSession
    use_rocksdb_state(spark)
    place = partition_column(records)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rules = rules_of(batch_id)
        decoded = decode_records(batch)
        if quarantine is None:
            decoded = fail_on_rejects(decoded)
        # Decoded once per batch; the delivered rows and the quarantine both read it.
        decoded = decoded.persist()
        try:
            received, delivered = Observation(f"received_{batch_id}"), Observation(f"delivered_{batch_id}")
            deliver(wire_records(moderate_decoded(decoded, rules, received, delivered)), batch_id)
            if quarantine is not None:
                quarantine(decoded.where(F.col("status").isin(*REJECTED))
                           .select("seq", "ts", "key", "value", "status", *place), batch_id)
            write_record(spark, {"batch": batch_id, "received": received.get["records"],
                                 "delivered": delivered.get["records"]}, TAPS_SCHEMA, f"{checkpoint}/taps/batch={batch_id}")
        finally:
            decoded.unpersist()

    writer = (drop_repeated_positions(records, place).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", f"{checkpoint}/query"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _rule_files(spark: SparkSession, folder: str, batch_id: int, block_log: str, term_log: str) -> dict:
    """The files of both rule logs: recorded on a batch's first attempt, reused on retries."""
    path = f"{folder}/batch={batch_id}"
    rows = read_records(spark, path, RULE_FILES_SCHEMA)
    if rows:
        return rows[0].asDict()
    files = {name: sorted(unquote(f) for f in read_changelog(spark, log).inputFiles())
             for name, log in (("block", block_log), ("term", term_log))}
    write_record(spark, files, RULE_FILES_SCHEMA, path)
    return files


def _read_files(spark: SparkSession, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], CHANGELOG_SCHEMA)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(*files)


def run_moderation_stream(spark: SparkSession, messages: str, block_log: str, term_log: str,
                          output: str, checkpoint: str, rejects: str | None = None,
                          on_error: str = "quarantine", available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int | None = 1 << 30) -> StreamingQuery:
    """Start the moderation stream; returns the running query.

    ``output`` receives one folder per micro-batch (``batch=<id>``) of
    records ``seq, ts, key, value`` (sender bytes and a JSON payload);
    ``rejects`` receives undecodable records the same way.  Tap counts are
    written under ``<checkpoint>/taps``.  A batch takes about
    ``max_bytes_per_trigger`` of files, or at most ``max_files_per_trigger`` files if given,
    so a first start works through its backlog in steps and no task's share grows with it.
    Rule logs grow by new files; files are never rewritten in place.
    """
    if on_error == "quarantine" and rejects is None:
        raise ValueError("quarantine mode needs a rejects folder")
    prepared: dict[str, object] = {}

    def current_rules(batch_id: int) -> Rules:
        files = _rule_files(spark, f"{checkpoint}/rule_files", batch_id, block_log, term_log)
        if prepared.get("files") != files:
            prepared["rules"] = load_rules(_read_files(spark, files["block"]), _read_files(spark, files["term"]))
            prepared["files"] = files
        return prepared["rules"]

    records = stream_message_log(spark, messages, max_files_per_trigger=max_files_per_trigger,
                                 max_bytes_per_trigger=max_bytes_per_trigger)
    return start_moderation(records, current_rules, folder_writer(output), folder_writer(rejects) if on_error == "quarantine" else None,
                            checkpoint, available_now, processing_time)


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """The delivered rows of a moderation stream, decoded: ``seq, ts, sender, receiver, text``."""
    wire = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(output).select("seq", "ts", "key", "value")
    return decode_messages(wire).select("seq", "ts", "sender", "receiver", "text")


def read_taps(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Records received and delivered per micro-batch."""
    return spark.read.schema(TAPS_SCHEMA).json(f"{checkpoint}/taps").select("batch", "received", "delivered")


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the message log as a stream until it is drained; return the delivered rows."""
    work = new_work_dir(spark, "moderate-stream")
    query = run_moderation_stream(
        spark, table_path(data_dir, MESSAGE_LOG), table_path(data_dir, BLOCK_LOG),
        table_path(data_dir, TERM_LOG), output=f"{work}/out", checkpoint=f"{work}/checkpoint",
        rejects=f"{work}/rejects")
    query.awaitTermination()
    return read_output(spark, f"{work}/out")


# The stream's final result equals the batch job's.
MODERATE_STREAM_SQL = MODERATE_BATCH_SQL

__all__ = ["MODERATE_STREAM_SQL", "moderate_stream", "read_message_log", "read_output", "read_taps", "run_moderation_stream",
           "wire_records"]
