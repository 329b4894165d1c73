"""Streaming jobs: several micro-batches, live rule changes, restarts and retries."""

from __future__ import annotations

import json
import os

import model
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import changelog, message_log, ts
from pyspark.sql import functions as F

from quietwire.sources import CHANGELOG_SCHEMA, MESSAGE_LOG_SCHEMA
from quietwire.sources.versioned import BatchVersionedTable, write_record
from quietwire.streaming import traffic
from quietwire.streaming.moderation import RULE_FILES_SCHEMA, read_output, read_taps, run_moderation_stream
from quietwire.streaming.rule_tables import live_rows, run_rule_table_stream
from quietwire.streaming.traffic import run_dedup_stream


def _split(src: str, dest: str, pieces: int, reverse: bool = False) -> None:
    """Write a parquet table as several files (by seq order) into ``dest``."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src).sort_by("seq")
    n = table.num_rows
    bounds = [(i * n // pieces, (i + 1) * n // pieces) for i in range(pieces)]
    if reverse:
        bounds = bounds[::-1]
    for i, (lo, hi) in enumerate(bounds):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"part-{i:03d}.parquet"))


def _msg(seq, sender, receiver, text):
    """A chat record made up for the test."""
    return (seq, sender, json.dumps({"text": text, "receiver": receiver}))


def test_stream_equals_batch_across_batches_and_restart(spark, odd_dir, tmp_path):
    inbox = str(tmp_path / "in")
    _split(os.path.join(odd_dir, "message_log.parquet"), inbox, 4)
    out, ckpt, rej = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "rej")
    blocks, terms = os.path.join(odd_dir, "block_log.parquet"), os.path.join(odd_dir, "term_log.parquet")
    run_moderation_stream(spark, inbox, blocks, terms, out, ckpt, rej, max_files_per_trigger=1).awaitTermination()
    # Restart with no new input, then with a file of copies of records already seen.
    run_moderation_stream(spark, inbox, blocks, terms, out, ckpt, rej).awaitTermination()
    pq.write_table(pq.read_table(os.path.join(inbox, "part-001.parquet")), os.path.join(inbox, "part-900.parquet"))
    run_moderation_stream(spark, inbox, blocks, terms, out, ckpt, rej).awaitTermination()

    got = {r["seq"]: r["text"] for r in read_output(spark, out).collect()}
    assert len(got) == read_output(spark, out).count()
    msgs, bl, tl = (model.load(os.path.join(odd_dir, f"{t}.parquet")) for t in ("message_log", "block_log", "term_log"))
    want = model.moderate(msgs, bl, tl)
    assert got == {k: v["text"] for k, v in want.items()}
    taps = read_taps(spark, ckpt).collect()
    assert sum(t["delivered"] for t in taps) == len(want)
    assert len(taps) >= 4


def test_a_backlog_is_worked_through_in_batches_of_limited_size(spark, odd_dir, tmp_path):
    inbox, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _split(os.path.join(odd_dir, "message_log.parquet"), inbox, 3)
    run_moderation_stream(spark, inbox, os.path.join(odd_dir, "block_log.parquet"), os.path.join(odd_dir, "term_log.parquet"),
                          out, ckpt, str(tmp_path / "rej"), max_bytes_per_trigger=1).awaitTermination()
    assert read_taps(spark, ckpt).count() == 3


def test_rule_changes_apply_to_later_messages_only(spark, tmp_path):
    inbox, blocks_dir, terms_dir = (str(tmp_path / n) for n in ("in", "blocks", "terms"))
    for d in (inbox, blocks_dir, terms_dir):
        os.makedirs(d)
    out, ckpt, rej = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "rej")
    q = run_moderation_stream(spark, inbox, blocks_dir, terms_dir, out, ckpt, rej,
                              available_now=False, processing_time="200 milliseconds")
    try:
        step = [0]

        def send(seq):
            message_log(spark, [_msg(seq, "a", "b", "red car")]).write.mode("append").parquet(inbox)
            q.processAllAvailable()

        def rule(folder, seq, key, value):
            changelog(spark, [(seq, key, value)]).write.mode("append").parquet(folder)
            step[0] += 1

        send(10)
        rule(terms_dir, 15, "red", "yes")
        send(20)
        rule(blocks_dir, 25, "b:a", "blocked")
        send(30)
        rule(blocks_dir, 35, "b:a", None)
        send(40)
        send(41)
        # Updates that reach the logs late, with a lower seq than others already read.
        rule(terms_dir, 5, "car", "yes")
        rule(blocks_dir, 6, "b:c", "blocked")
        send(42)
        message_log(spark, [_msg(43, "c", "b", "hello")]).write.mode("append").parquet(inbox)
        q.processAllAvailable()
    finally:
        q.stop()
    got = {r["seq"]: r["text"] for r in read_output(spark, out).collect()}
    assert got == {10: "red car", 20: "*** car", 40: "*** car", 41: "*** car", 42: "*** ***"}


def test_retried_batch_uses_the_rules_of_its_first_attempt(spark, tmp_path):
    inbox, blocks_dir, terms_dir = (str(tmp_path / n) for n in ("in", "blocks", "terms"))
    message_log(spark, [_msg(100, "a", "b", "red car")]).write.parquet(inbox)
    spark.createDataFrame([], CHANGELOG_SCHEMA).write.parquet(blocks_dir)
    changelog(spark, [(2, "red", "yes")]).write.parquet(terms_dir)
    first = spark.read.parquet(terms_dir).inputFiles()
    changelog(spark, [(1, "car", "yes")]).write.mode("append").parquet(terms_dir)
    ckpt = str(tmp_path / "ckpt")
    # The first attempt of batch 0 read the term log before "car" was added, then failed.
    write_record(spark, {"block": [], "term": first}, RULE_FILES_SCHEMA, f"{ckpt}/rule_files/batch=0")
    out = str(tmp_path / "out")
    run_moderation_stream(spark, inbox, blocks_dir, terms_dir, out, ckpt, str(tmp_path / "rej")).awaitTermination()
    assert [r["text"] for r in read_output(spark, out).collect()] == ["*** car"]


def test_messages_exactly_the_gap_apart_start_a_new_session(spark, tmp_path):
    rows = [_msg(0, "a", "b", "x"), _msg(1800, "a", "b", "y"), _msg(3599, "a", "b", "z")]
    message_log(spark, rows).write.parquet(str(tmp_path / "in"))
    table = str(tmp_path / "table")
    traffic.run_sender_sessions(spark, str(tmp_path / "in"), table, str(tmp_path / "ckpt")).awaitTermination()
    got = BatchVersionedTable(spark, table, traffic.SESSION_SCHEMA).read().orderBy("session_start").collect()
    assert [(r["session_start"], r["session_end"], r["messages"]) for r in got] == [
        (ts(0), ts(1800), 1), (ts(1800), ts(5399), 2)]


def test_rule_table_stream_any_order(spark, odd_dir, tmp_path):
    inbox = str(tmp_path / "blocks")
    _split(os.path.join(odd_dir, "block_log.parquet"), inbox, 5, reverse=True)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_rule_table_stream(spark, inbox, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["key"]: (r["value"], r["seq"]) for r in live_rows(spark, table).collect()}
    assert got == model.snapshot(model.load(os.path.join(odd_dir, "block_log.parquet")))


def test_dedup_stream_never_emits_a_seq_twice(spark, odd_dir, tmp_path):
    inbox = str(tmp_path / "in")
    _split(os.path.join(odd_dir, "message_log.parquet"), inbox, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_dedup_stream(spark, inbox, out, ckpt, max_files_per_trigger=1).awaitTermination()
    pq.write_table(pq.read_table(os.path.join(inbox, "part-000.parquet")), os.path.join(inbox, "part-500.parquet"))
    run_dedup_stream(spark, inbox, out, ckpt).awaitTermination()
    df = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(out)
    distinct = pa.compute.count_distinct(pq.read_table(os.path.join(odd_dir, "message_log.parquet"))["seq"]).as_py()
    assert df.count() == distinct
    assert df.select("seq").distinct().count() == distinct
    assert df.where(F.col("seq").isNull()).count() == 0


def test_windowed_streams_across_batches_and_restart(spark, odd_dir, tmp_path):
    """Counts, bursts and sessions stay exact when late rows and copies arrive in later batches."""
    from oracle import compare

    inbox = str(tmp_path / "in")
    _split(os.path.join(odd_dir, "message_log.parquet"), inbox, 4)
    jobs = {
        "windows": (traffic.run_traffic_windows, traffic.WINDOW_SCHEMA, traffic.TRAFFIC_WINDOWS_STREAM_SQL),
        "bursts": (traffic.run_burst_alerts, traffic.BURST_SCHEMA, traffic.BURST_SENDERS_STREAM_SQL),
        "sessions": (traffic.run_sender_sessions, traffic.SESSION_SCHEMA, traffic.SENDER_SESSIONS_STREAM_SQL),
    }

    def run(name, max_files=None):
        start, _, _ = jobs[name]
        table, ckpt = str(tmp_path / name / "table"), str(tmp_path / name / "ckpt")
        if name == "bursts":
            q = start(spark, inbox, table, str(tmp_path / name / "alerts"), ckpt, max_files_per_trigger=max_files)
        else:
            q = start(spark, inbox, table, ckpt, max_files_per_trigger=max_files)
        q.awaitTermination()

    for name in jobs:
        run(name, max_files=1)
    pq.write_table(pq.read_table(os.path.join(inbox, "part-002.parquet")), os.path.join(inbox, "part-800.parquet"))
    for name in jobs:
        run(name)
    for name, (_, schema, sql) in jobs.items():
        stored = BatchVersionedTable(spark, str(tmp_path / name / "table"), schema).read()
        assert compare(stored, sql, odd_dir) == "", name
    alerts = spark.read.parquet(str(tmp_path / "bursts" / "alerts"))
    assert alerts.count() == alerts.select("window_start", "sender").distinct().count()
