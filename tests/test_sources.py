"""Sources and sinks: the Kafka record mapping, taps, and reading every log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quietwire.operators.taps import tap
from quietwire.sources import read_logs
from quietwire.sources.kafka import from_kafka_rows, read_kafka, to_kafka_rows


def test_kafka_rows_map_offsets_to_seq_and_back(spark):
    # A made-up chat record in the shape the Kafka source produces.
    rows = spark.createDataFrame(
        [(b"alice", b'{"text":"hi","receiver":"bob"}', "messages", 0, 41, dt.datetime(2026, 3, 2))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    records = from_kafka_rows(rows)
    assert records.columns == ["seq", "ts", "key", "value", "partition"]
    out = to_kafka_rows(records).first()
    assert bytes(out["key"]) == b"alice"
    assert {h["key"]: bytes(h["value"]) for h in out["headers"]} == {"seq": b"41", "partition": b"0"}


def test_kafka_without_connector_fails_clearly(spark):
    with pytest.raises(RuntimeError, match="Kafka connector"):
        read_kafka(spark, "localhost:9092", "messages", streaming=False)


def test_tap_counts_rows_without_changing_them(spark, small_dir):
    messages, blocks, terms = read_logs(spark, small_dir)
    observed, obs = tap(messages.where(F.col("value").isNotNull()), "non_empty")
    n = observed.count()
    assert obs.get["records"] == n
    assert blocks.count() > 0 and terms.count() > 0
