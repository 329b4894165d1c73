"""The write side of the jobs: quarantine, fail-fast, reruns and partitioned exports."""

from __future__ import annotations

import datetime as dt
import json
import os

import model
import pytest
from helpers import T0, changelog, message_log
from pyspark.sql import functions as F

from quietwire.operators.snapshot_table import SnapshotTable
from quietwire.plans import moderation
from quietwire.plans.moderation import run_moderation, write_filtered_records, write_hourly_export
from quietwire.sources import MESSAGE_LOG_SCHEMA, table_path


def _paths(d):
    return (table_path(d, "message_log"), table_path(d, "block_log"), table_path(d, "term_log"))


def test_run_moderation_writes_output_and_quarantine(spark, odd_dir, tmp_path):
    out, rej = str(tmp_path / "out"), str(tmp_path / "rejects")
    taps = run_moderation(spark, *_paths(odd_dir), output=out, rejects=rej)
    msgs, bl, tl = (model.load(p) for p in _paths(odd_dir))
    want = model.moderate(msgs, bl, tl)
    got = spark.read.parquet(out)
    assert got.count() == len(want) == taps["delivered"]
    bad = {s for s, m in model.decoded(msgs).items() if m["status"] in ("malformed", "unknown_field", "bad_type")}
    rejects = spark.read.parquet(rej)
    assert {r["seq"] for r in rejects.collect()} == bad
    assert rejects.count() == len(bad)
    # Bytes are kept exactly, invalid UTF-8 included.
    raw = {r["seq"]: r["value"] for r in msgs}
    assert all(bytes(r["value"]) == raw[r["seq"]] for r in rejects.collect())
    # A rerun replaces the output instead of adding to it.
    run_moderation(spark, *_paths(odd_dir), output=out, rejects=rej)
    assert spark.read.parquet(out).count() == len(want)


def test_fail_mode_stops_the_job(spark, tmp_path):
    # A made-up message and a deliberately broken payload.
    msgs = message_log(spark, [(1, "a", json.dumps({"text": "x", "receiver": "b"})), (2, "a", "[1]")])
    logs = tmp_path / "logs"
    msgs.write.parquet(str(logs / "m"))
    changelog(spark, [(0, "k", "v")]).write.parquet(str(logs / "b"))
    changelog(spark, [(0, "red", "yes")]).write.parquet(str(logs / "t"))
    with pytest.raises(Exception, match="undecodable"):
        run_moderation(spark, str(logs / "m"), str(logs / "b"), str(logs / "t"),
                       output=str(tmp_path / "out"), on_error="fail")


def test_filtered_records_rerun_adds_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "records")
    recs = moderation.filtered_records(spark, small_dir)
    write_filtered_records(recs, out)
    write_filtered_records(moderation.filtered_records(spark, small_dir), out)
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("seq").distinct().count() == recs.count()
    for r in stored.limit(50).collect():
        assert list(json.loads(r["value"]).keys()) == ["text", "receiver"]


def test_hourly_export_replaces_only_covered_hours(spark, small_dir, tmp_path):
    out = str(tmp_path / "hourly")
    delivered = moderation.moderate_batch(spark, small_dir)
    write_hourly_export(delivered, out)
    first_hour = delivered.agg(F.min(F.date_trunc("hour", "ts"))).first()[0]
    one_hour = delivered.where(F.date_trunc("hour", "ts") == F.lit(first_hour)).limit(1)
    write_hourly_export(one_hour, out)
    stored = spark.read.parquet(out)
    others = delivered.where(F.date_trunc("hour", "ts") != F.lit(first_hour)).count()
    assert stored.count() == others + 1
    assert any(name.startswith("date=") for name in os.listdir(out))


def test_snapshot_table_merge_any_order_and_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "snap"))
    rows = [("block", "a:b", "x", 1), ("block", "a:b", None, 5), ("block", "a:c", "y", 3),
            ("term", "red", "yes", 2), ("term", "red", "no", 4), ("block", None, "z", 6)]
    schema = "log STRING, key STRING, value STRING, seq BIGINT"
    late, early = rows[1:3] + rows[4:], rows[:1] + rows[3:4]
    table.merge(spark.createDataFrame(late, schema))
    table.merge(spark.createDataFrame(early, schema))
    table.merge(spark.createDataFrame(early, schema))
    live = {(r["log"], r["key"]): (r["value"], r["seq"]) for r in table.live().collect()}
    assert live == {("block", "a:c"): ("y", 3), ("term", "red"): ("no", 4)}
    assert table.watermarks() == {"block": 6, "term": 4}


def test_wire_schema_matches_message_log(spark):
    assert [f.name for f in MESSAGE_LOG_SCHEMA] == ["seq", "ts", "key", "value"]


def test_versioned_table_pointer_lag_and_retry(spark, tmp_path):
    from quietwire.sources.versioned import BatchVersionedTable, write_record

    table = BatchVersionedTable(spark, str(tmp_path / "t"), "k STRING, n BIGINT")
    table.commit(spark.createDataFrame([("a", 1)], table.schema), 0)
    table.commit(spark.createDataFrame([("a", 2)], table.schema), 1)
    assert table.latest_version() == 1
    assert {r["n"] for r in table.read(before=1).collect()} == {1}
    # A crash after version 2's data and commit record, before its pointer.
    spark.createDataFrame([("a", 3)], table.schema).write.parquet(table._data(2))
    write_record(spark, {"version": 2, "meta": None}, table.COMMIT_SCHEMA, f"{table.path}/commits/c=2")
    assert table.latest_version() == 2
    assert {r["n"] for r in table.read().collect()} == {3}
    assert table.latest_version(before=2) == 1


def test_remasked_history_and_dedup_tables(spark, small_dir, tmp_path):
    from quietwire.plans import log_checks, replay
    from quietwire.sources.versioned import BatchVersionedTable

    asof = replay.moderate_asof(spark, small_dir)
    history = BatchVersionedTable(spark, str(tmp_path / "history"), asof.schema)
    history.commit(asof, 0)
    replay.remask_stored_history(history, moderation._rules(spark, small_dir))
    got = {r["seq"]: r["text"] for r in history.read().collect()}
    want = {r["seq"]: r["text"] for r in replay.remask_delivered(spark, small_dir).collect()}
    assert history.latest_version() == 1 and got == want

    table = str(tmp_path / "dedup")
    log_checks.write_dedup_message_log(spark, small_dir, table)
    log_checks.write_dedup_message_log(spark, small_dir, table)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("seq").distinct().count() == \
        spark.read.parquet(table_path(small_dir, "message_log")).select("seq").distinct().count()


def test_hourly_export_empties_covered_hours(spark, tmp_path):
    out = str(tmp_path / "hours")
    schema = "seq BIGINT, ts TIMESTAMP, sender STRING, receiver STRING, text STRING"
    rows = [(i, T0 + dt.timedelta(hours=i), "a", "b", "x") for i in range(3)]
    write_hourly_export(spark.createDataFrame(rows, schema), out)
    # The rerun covers hours 0 and 1; by now every message of hour 1 is blocked.
    write_hourly_export(spark.createDataFrame(rows[:1], schema), out, hours=[T0, T0 + dt.timedelta(hours=1)])
    assert sorted(r["seq"] for r in spark.read.parquet(out).collect()) == [0, 2]


def test_batches_become_visible_in_all_outputs_at_once(spark, tmp_path):
    from quietwire.sources.transactional import TransactionalOutputs

    schemas = {"a": "n long", "b": "n long"}
    out = TransactionalOutputs(spark, str(tmp_path / "out"), schemas)
    assert out.next_batch() == 0 and out.read("a").count() == 0
    assert out.publish(0, {"a": spark.range(3).toDF("n"), "b": spark.range(2).toDF("n")})
    out.stage("a", spark.range(9).toDF("n"))  # an attempt that never got to its commit
    assert (out.read("a").count(), out.read("b").count()) == (3, 2)
    again = TransactionalOutputs(spark, str(tmp_path / "out"), schemas)
    assert not again.publish(0, {"a": spark.range(5).toDF("n"), "b": spark.range(5).toDF("n")})
    assert again.next_batch() == 1 and again.publish(1, {"a": spark.range(1).toDF("n"), "b": spark.range(0).toDF("n")})
    assert sorted((r["batch"], r["n"]) for r in out.read("a").collect()) == [(0, 0), (0, 1), (0, 2), (1, 0)]


def test_a_retry_keeps_what_the_failed_attempt_finished(spark, tmp_path):
    from quietwire.sources.transactional import TransactionalOutputs

    class BreaksOnce(TransactionalOutputs):
        staged = []

        def stage(self, name, rows):
            self.staged.append(name)
            if self.staged == ["a", "b"]:
                raise ConnectionError("the writer was lost")
            return super().stage(name, rows)

    out = BreaksOnce(spark, str(tmp_path / "out"), {"a": "n long", "b": "n long"})
    tables = {"a": spark.range(3).toDF("n"), "b": spark.range(2).toDF("n")}
    with pytest.raises(ConnectionError):
        out.publish(0, tables)
    assert out.read("a").count() == 0
    assert out.publish(0, tables) and out.staged == ["a", "b", "b"]
    assert (out.read("a").count(), out.read("b").count()) == (3, 2)
    # Other tables are written anew.
    assert out.publish(1, {"a": spark.range(4).toDF("n"), "b": tables["b"]}) and out.staged[3:] == ["a", "b"]
