"""The moderation service on message-bus topics.

Messages come from a topic with any number of partitions, rules from two further
topics, and moderated records go to an output topic.  A record is identified by
partition and offset.

Rule topics are read as they stand when a batch first runs, so changes take effect
without a restart.  The last offset of each of their partitions is recorded under the
batch id, and a retried batch reads the same records again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietwire.plans.rules import Rules, load_rules
from quietwire.sources.kafka import read_kafka, write_kafka
from quietwire.sources.versioned import read_records, write_record
from quietwire.streaming.moderation import BatchWriter, start_moderation

POSITIONS_SCHEMA = "block MAP<STRING, BIGINT>, term MAP<STRING, BIGINT>"


def _positions(topic: DataFrame) -> dict[str, int]:
    """The last offset of each partition."""
    return {str(r["partition"]): r["last"] for r in topic.groupBy("partition").agg(F.max("seq").alias("last")).collect()}


def _changelog(topic: DataFrame, positions: dict[str, int]) -> DataFrame:
    """The topic's updates up to the given offsets, as text."""
    parts = [(F.col("partition") == int(p)) & (F.col("seq") <= last) for p, last in (positions or {}).items()]
    return topic.where(reduce(lambda a, b: a | b, parts, F.lit(False))).select(
        "seq", "ts", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def moderate_topics(messages: DataFrame, read_blocks: Callable[[], DataFrame], read_terms: Callable[[], DataFrame],
                    deliver: BatchWriter, quarantine: BatchWriter | None, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Moderate a stream of topic records ``seq, ts, key, value, partition`` (``seq`` is the offset).

    ``read_blocks`` and ``read_terms`` return the rule topics as they stand, in the
    same form.  All updates of a key lie in one partition; the highest offset wins.
    Without ``quarantine`` the first undecodable record stops the query.
    """
    spark = messages.sparkSession
    prepared: dict[str, object] = {}

    def rules_of(batch_id: int) -> Rules:
        path = f"{checkpoint}/rule_positions/batch={batch_id}"
        topics = {"block": read_blocks(), "term": read_terms()}
        rows = read_records(spark, path, POSITIONS_SCHEMA)
        at = rows[0].asDict() if rows else {name: _positions(topic) for name, topic in topics.items()}
        if not rows:
            write_record(spark, at, POSITIONS_SCHEMA, path)
        if prepared.get("at") != at:
            prepared["rules"] = load_rules(*(_changelog(topics[name], at[name]) for name in ("block", "term")))
            prepared["at"] = at
        return prepared["rules"]

    return start_moderation(messages, rules_of, deliver, quarantine, checkpoint, available_now, processing_time)


def serve_kafka(spark: SparkSession, bootstrap: str, messages: str, block_log: str, term_log: str, output: str,
                checkpoint: str, rejects: str | None = None, processing_time: str = "10 seconds") -> StreamingQuery:
    """Run the service on Kafka topics, from their earliest committed records.

    Kafka's sink may repeat records after a failure; each carries its source partition
    and offset in its headers, by which readers remove copies.
    """
    def to(topic: str) -> BatchWriter:
        return lambda rows, batch_id: write_kafka(rows, bootstrap, topic)

    return moderate_topics(
        read_kafka(spark, bootstrap, messages), lambda: read_kafka(spark, bootstrap, block_log, streaming=False),
        lambda: read_kafka(spark, bootstrap, term_log, streaming=False), to(output), to(rejects) if rejects else None,
        checkpoint, processing_time=processing_time)
