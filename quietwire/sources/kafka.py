"""Kafka adapter: the message bus the service reads from and writes to.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp``; the jobs work on ``seq, ts, key, value``.  The offset is the
log position, so it becomes ``seq``; with several partitions a record's
identity is ``(partition, seq)``, and the partition column is kept.

Reading starts from the earliest offset on a first start and sees committed
records only, as the service does.  Spark's Kafka sink is at-least-once, so
written records carry their ``seq`` (and partition) in headers, and readers
de-duplicate on them.  The connector ships as a separate package
(``spark-sql-kafka-0-10``); without it the readers raise a clear error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_OPTIONS = {
    "startingOffsets": "earliest",
    "kafka.isolation.level": "read_committed",
    "includeHeaders": "true",
}


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Kafka-shaped rows to records: ``seq, ts, key, value, partition``."""
    return rows.select(F.col("offset").alias("seq"), F.col("timestamp").alias("ts"),
                       F.col("key"), F.col("value"), F.col("partition"))


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Records to Kafka-shaped rows: ``key, value, headers`` carrying seq (and partition)."""
    headers = [F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))]
    if "partition" in records.columns:
        headers.append(F.struct(F.lit("partition").alias("key"),
                                F.col("partition").cast("string").cast("binary").alias("value")))
    return records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                          F.array(*headers).alias("headers"))


def _missing_connector(exc: Exception) -> bool:
    text = str(exc)
    return "kafka" in text.lower() and any(
        marker in text for marker in ("Failed to find data source", "Failed to find the data source",
                                      "DATA_SOURCE_NOT_FOUND"))


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, streaming: bool = True,
               max_per_batch: int = 5_000_000) -> DataFrame:
    """The records of a topic, from the earliest committed offset; a stream takes ``max_per_batch`` at a time."""
    reader = spark.readStream.option("maxOffsetsPerTrigger", max_per_batch) if streaming else spark.read
    try:
        rows = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("subscribe", topic).options(**READ_OPTIONS).load())
    except AnalysisException as exc:
        if _missing_connector(exc):
            raise RuntimeError("the Spark Kafka connector (spark-sql-kafka-0-10) is not installed") from exc
        raise
    return from_kafka_rows(rows)


def write_kafka(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Append records to a topic (batch, at-least-once; readers de-duplicate on the seq header)."""
    try:
        (to_kafka_rows(records).write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("topic", topic).save())
    except AnalysisException as exc:
        if _missing_connector(exc):
            raise RuntimeError("the Spark Kafka connector (spark-sql-kafka-0-10) is not installed") from exc
        raise
