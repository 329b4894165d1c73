"""Recovered rejects, rolled-back rules, and checks of what masking misses or damages."""

from __future__ import annotations

import json
import unicodedata

from helpers import changelog, message_log, ts
from pyspark.sql import functions as F

from quietwire.operators.changelog import latest_by_key
from quietwire.operators.wire import reject_records
from quietwire.plans.log_checks import repeats_within
from quietwire.plans.repairs import account_records, erase_stored_accounts, publish_rollback, recover_stored_rejects, recoverable, rollback_updates
from quietwire.plans.rules import load_rules
from quietwire.plans.rule_tables import term_activity_timeline
from quietwire.sources import CHANGELOG_SCHEMA, MESSAGE_LOG_SCHEMA, read_changelog, table_path
from quietwire.sources.versioned import BatchVersionedTable

# Payloads made up for the test, some of them deliberately outside the message format.
PAYLOADS = [
    (1, "a", '{"text": "red car", "receiver": "b", "lang": "en"}'),
    (2, "a", '{"Text": "x", "receiver": "b"}'),
    (3, "a", '{"extra": {"text": 5, "deep": [1]}, "text": 7.50, "receiver": "b"}'),
    (4, "a", '{"text": {"t": 1}, "receiver": "b", "x": 1}'),
    (5, "c", '{"x": null, "text": "hi", "receiver": "b"}'),
    (6, "a", '{"text": "fine", "receiver": "b"}'),
    (7, "a", '{"text": "cut'),
]


def _rules(spark):
    return load_rules(changelog(spark, [(1, "b:c", "spam")]), changelog(spark, [(1, "red", "yes")]))


def test_unknown_fields_are_ignored_on_recovery(spark):
    found = recoverable(reject_records(message_log(spark, PAYLOADS + PAYLOADS[:1]))).collect()
    assert sorted((r["seq"], r["text"]) for r in found if r["seq"] != 2) == [(1, "red car"), (3, "7.50"), (5, "hi")]
    assert [r["text"] for r in found if r["seq"] == 2] == [None]


def test_recovery_moves_records_once(spark, tmp_path):
    rejects = reject_records(message_log(spark, PAYLOADS))
    quarantine = BatchVersionedTable(spark, str(tmp_path / "q"), rejects.schema)
    delivered = BatchVersionedTable(spark, str(tmp_path / "d"),
                                    "seq BIGINT, ts TIMESTAMP, sender STRING, receiver STRING, text STRING")
    quarantine.commit(rejects, 0)
    for _ in range(2):
        recover_stored_rejects(quarantine, delivered, _rules(spark))
        assert sorted((r["seq"], r["text"]) for r in delivered.read().collect()) == [
            (1, "*** car"), (2, None), (3, "7.50")]
        assert sorted(r["seq"] for r in quarantine.read().collect()) == [4, 7]


def test_published_rollback_restores_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = [(1, "a", "x"), (2, "b", ""), (3, "c", "x"), (4, "a", "y"), (5, "b", None), (6, "d", "z"), (7, "c", "y"),
            (8, "c", "x"), (8, "c", "x")]
    changelog(spark, rows).write.parquet(path)
    log = read_changelog(spark, path)
    assert {r["key"]: r["value"] for r in rollback_updates(log, 3).collect()} == {"a": "x", "b": "", "d": None}
    publish_rollback(log, 3, path, after=50)
    log = read_changelog(spark, path)
    assert {r["key"]: r["value"] for r in latest_by_key(log).collect()} == {"a": "x", "b": "", "c": "x"}
    assert rollback_updates(log, 3).count() == 0
    assert log.where("seq > 8").agg(F.min("seq")).first()[0] > 50


def test_repeats_count_back_one_minute_only(spark):
    rows = [(1, ts(0), "a"), (2, ts(59), "a"), (3, ts(119), "a"), (4, ts(180), "a"), (5, ts(180), "a"), (6, ts(181), None),
            (7, ts(200), None), (8, ts(90), "b"), (9, ts(60), "b")]
    df = spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP, text STRING")
    got = {r["seq"]: r["previous_seq"] for r in repeats_within(df, ["text"], 60).collect()}
    assert got == {2: 1, 3: 2, 5: 4, 7: 6, 8: 9}


def test_term_hours_follow_the_log_clock(spark, tmp_path):
    hour = 3600
    # The second message is dated three hours after the first, so the log clock jumps there.
    chat = json.dumps({"text": "x", "receiver": "b"})
    message_log(spark, [(10, "a", chat), (3 * hour, "a", chat)]).write.parquet(table_path(str(tmp_path), "message_log"))
    changelog(spark, [(5, "red", "yes"), (3 * hour + 1, "red", "no"), (3 * hour + 2, "car", "yes"),
                      (3 * hour + 3, "never", "no")]).write.parquet(table_path(str(tmp_path), "term_log"))
    got = sorted((r["term"], r["hour"]) for r in term_activity_timeline(spark, str(tmp_path)).collect())
    assert got == [("car", ts(3 * hour)), *[("red", ts(h * hour)) for h in range(4)]]


def test_accounts_are_erased_from_all_stored_tables(spark, tmp_path):
    # Records and names made up for the test.
    records = message_log(spark, [
        (1, "x:y", "{}"), (2, "a", '{"receiver": "x:y", "text": "t"}'), (3, "a", '{"receiver": "x:y", "text": {"a": 1, "a": 2}}'),
        (4, "a", '{"receiver": "x:y", "more": 1}'), (5, "a", '{"receiver": {"x:y": 1}}'), (6, "a", '{"receiver": "x:y"'),
        (7, None, None), (8, "X:Y", '{"receiver": "x", "text": "x:y"}')])
    keys = ["x:y:b", "b:x:y", "x:b", "x:y", ":x:y", "x:y:", None, "b", "a:x:y:b"]
    blocks = changelog(spark, [(i, k, None if i % 2 else "r") for i, k in enumerate(keys)])
    tables = []
    for name, rows, schema in (("m", records, MESSAGE_LOG_SCHEMA), ("b", blocks, CHANGELOG_SCHEMA), ("d", records.select("seq"), "seq long"),
                               ("q", records.select("seq"), "seq long"), ("l", blocks, CHANGELOG_SCHEMA)):
        tables.append(BatchVersionedTable(spark, str(tmp_path / name), schema))
        tables[-1].commit(rows, 0)
    erase_stored_accounts(["x:y"], *tables)
    left = [sorted(r["seq"] for r in t.read().collect()) for t in tables]
    assert left == [[5, 6, 7, 8], [2, 3, 6, 7, 8], [5, 6, 7, 8], [5, 6, 7, 8], [2, 3, 6, 7, 8]]
    assert account_records(tables[0].read(), ["x:y"]).count() == 0
