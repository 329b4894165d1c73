"""Moderation on topics: identity by partition and offset, live rules, restarts and retries."""

from __future__ import annotations

import json

from helpers import ts

from quietwire.sources.versioned import write_record
from quietwire.streaming.moderation import folder_writer
from quietwire.streaming.topics import POSITIONS_SCHEMA, moderate_topics

SCHEMA = "seq BIGINT, ts TIMESTAMP, key BINARY, value BINARY, partition INT"


def _topic(spark, rows):
    """Topic records made up for the test: (partition, offset, key, value)."""
    def raw(x):
        return None if x is None else x.encode()
    return spark.createDataFrame([(o, ts(o), raw(k), raw(v), p) for p, o, k, v in rows], SCHEMA)


def _chat(text):
    return json.dumps({"text": text, "receiver": "b"})


def test_topics_end_to_end(spark, tmp_path):
    inbox, out, rej, ckpt = (str(tmp_path / n) for n in ("in", "out", "rej", "ckpt"))
    blocks, terms = [(0, 0, "b:c", "spam")], [(0, 0, "red", "yes"), (0, 1, "car", "yes")]
    # The first attempt of batch 0 saw the term topic before "car" was added, then failed.
    write_record(spark, {"block": {"0": 0}, "term": {"0": 0}}, POSITIONS_SCHEMA, f"{ckpt}/rule_positions/batch=0")

    def run():
        stream = spark.readStream.schema(SCHEMA).parquet(inbox)
        moderate_topics(stream, lambda: _topic(spark, blocks), lambda: _topic(spark, terms), folder_writer(out),
                        folder_writer(rej), ckpt).awaitTermination()

    first = [(0, 7, "a", _chat("red car")), (1, 7, "a", _chat("blue")), (1, 8, "c", _chat("x")), (2, 7, "a", "[1]")]
    _topic(spark, first + first[:1]).write.parquet(inbox)
    run()
    blocks.append((0, 1, "b:c", None))
    _topic(spark, [*first, (0, 8, "c", _chat("red car"))]).write.mode("append").parquet(inbox)
    run()
    got = {(r["partition"], r["seq"]): json.loads(bytes(r["value"]))["text"] for r in spark.read.schema(SCHEMA).parquet(out).collect()}
    assert got == {(0, 7): "*** car", (1, 7): "blue", (0, 8): "*** ***"}
    assert spark.read.schema(SCHEMA).parquet(out).count() == 3
    assert [(r["partition"], r["seq"]) for r in spark.read.schema(SCHEMA).parquet(rej).collect()] == [(2, 7)]
