"""Readers and writers for the three logs of the moderation service.

``message_log`` holds keyed chat records (sender as the key, a JSON payload
as the value); ``block_log`` and ``term_log`` are string-to-string changelogs
of the two rule tables, where a null value deletes a key.  All three share
one log clock, ``seq``.  Every reader passes an explicit schema, so no job
depends on schema inference and a changed file layout fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

MESSAGE_LOG = "message_log"
BLOCK_LOG = "block_log"
TERM_LOG = "term_log"


def table_path(data_dir: str, name: str) -> str:
    """Path of one log inside a data folder holding ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_message_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw message log: ``seq, ts, key BINARY, value BINARY``."""
    return spark.read.format(fmt).schema(MESSAGE_LOG_SCHEMA).load(path)


def read_changelog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a whole rule changelog, deletes included: ``seq, ts, key, value``."""
    return spark.read.format(fmt).schema(CHANGELOG_SCHEMA).load(path)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The message log, the block log and the term log of one data folder."""
    return (
        read_message_log(spark, table_path(data_dir, MESSAGE_LOG)),
        read_changelog(spark, table_path(data_dir, BLOCK_LOG)),
        read_changelog(spark, table_path(data_dir, TERM_LOG)),
    )


def _stream(spark: SparkSession, path: str, schema, fmt: str,
            max_files_per_trigger: int | None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder; a single file is streamed through its folder."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_message_log(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read the message log as a stream of files with an explicit schema.

    ``path`` is a folder that receives new files, or one file.  A micro-batch takes at most
    so many files or, where their number is not limited, about so many bytes.
    """
    return _stream(spark, path, MESSAGE_LOG_SCHEMA, fmt, max_files_per_trigger, max_bytes_per_trigger)


def stream_changelog(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a rule changelog as a stream of files with an explicit schema."""
    return _stream(spark, path, CHANGELOG_SCHEMA, fmt, max_files_per_trigger)


def write_records(records: DataFrame, path: str, fmt: str = "parquet",
                  mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append keyed records (or any rows) to a folder.

    The same writer publishes messages, rule updates or moderated output.
    """
    writer = records.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
