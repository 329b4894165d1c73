"""Hand-built cases pinning the exact semantics of decode, rules, blocking and masking."""

from __future__ import annotations

import json
import time

import pytest
from helpers import by_key, changelog, message_log
from pyspark.sql import functions as F

from quietwire.operators.changelog import latest_by_key
from quietwire.operators.masking import mask_column, ranked_terms
from quietwire.operators.wire import decode_messages, encode_messages
from quietwire.plans.moderation import moderate
from quietwire.plans.rule_tables import mutual_blocks
from quietwire.plans.rules import load_rules


def _payload(text, receiver):
    return json.dumps({"text": text, "receiver": receiver})


def test_moderation_drops_blocked_and_masks_the_rest(spark):
    """A lifted block, a flag that is not "yes", and a missing receiver."""
    # Names, terms and chat lines are made up for the test.
    blocks = changelog(spark, [(0, "ines:otto", "spam"), (1, "ines:mara", "no"), (2, "ines:otto", None)])
    terms = changelog(spark, [(0, "plum", "yes"), (1, "fig tree", "yes"), (2, "pear", "YES")])
    msgs = message_log(spark, [(10, "otto", _payload("Plum pie", "ines")),
                               (11, "mara", _payload("hello", "ines")),
                               (12, "mara", _payload("a FIG TREE, a pear", "otto")),
                               (13, "mara", _payload("plums", None))])
    out = by_key(moderate(msgs, load_rules(blocks, terms)).collect(), "seq")
    assert {k: v["text"] for k, v in out.items()} == {10: "**** pie", 12: "a ********, a pear", 13: "****s"}


def test_numbers_keep_their_spelling_and_nested_values_are_rejected(spark):
    # Payloads made up for the test; the last one escapes a letter of the field name.
    cases = ['{"text": 1.50, "receiver": "b"}', '{"receiver":1e5,"text":12345678901234567890.123456789}',
             '{"text": "1.50", "receiver": -0.0}', '{"text": "[x", "receiver": null}', '{"te\\u0078t": {"a": 1}}']
    got = decode_messages(message_log(spark, [(i, "a", c) for i, c in enumerate(cases)])).orderBy("seq").collect()
    assert [(r["text"], r["receiver"], r["status"]) for r in got] == [
        ("1.50", "b", "ok"), ("12345678901234567890.123456789", "1e5", "ok"), ("1.50", "-0.0", "ok"),
        ("[x", None, "ok"), (None, None, "bad_type")]


def test_mutual_blocks_with_colons_in_names(spark, tmp_path):
    rows = [(0, "x:y:z", "spam"), (1, "y:z:x", "spam"), (2, "a:b", "spam"), (3, "b:a", ""), (4, "c:c", "spam"), (5, "d:e", "x")]
    changelog(spark, rows).write.parquet(str(tmp_path / "block_log.parquet"))
    assert sorted(tuple(r) for r in mutual_blocks(spark, str(tmp_path)).collect()) == [("a", "b"), ("x", "y:z")]


def test_a_thousand_terms_plan_quickly(spark):
    terms = [f"term{i}" for i in range(1000)]
    start = time.perf_counter()
    column = mask_column(F.col("t"), terms)
    assert time.perf_counter() - start < 1
    df = spark.createDataFrame([("a TERM7 and term1000",)], "t STRING")
    assert df.select(column.alias("t")).first()["t"] == "a ***** and *****000"


# Terms and texts made up for the test.
MASK_CASES = [
    (["black"], "BLACK Black night", "***** ***** night"),
    (["red"], "bored, red, RED", "bo***, ***, ***"),
    (["black night"], "a Black Night", "a ***********"),
    (["aa"], "aaa", "**a"),
    (["a.c"], "abc a.c", "abc ***"),
    (["a\\Eb"], "a\\Eb", "****"),
    (["$1"], "pay $1", "pay **"),
    (["кот"], "КОТ кот", "КОТ ***"),
    (["é"], "É é", "É *"),
    (["black", "blackout"], "blackout", "*****out"),
    (["ab", "ca"], "cab", "c**"),
    (["red", "bored"], "bored", "*****"),
    (["Red", "bored"], "bored", "bo***"),
    (["a", "b*"], "ba", "**"),
    (["😀"], "a😀b", "a**b"),
    ([""], "abc", "abc"),
    ([], "red", "red"),
    (["red"], None, None),
    (["red"], "", ""),
    (["é"], "café café", "café caf**"),
    (["(x|y)", "[z", "^q", "\\d"], "(x|y) [z ^q \\d 5", "***** ** ** ** 5"),
]


@pytest.mark.parametrize("terms,text,expected", MASK_CASES)
def test_mask_fold(spark, terms, text, expected):
    df = spark.createDataFrame([(text,)], "text STRING")
    got = df.select(mask_column(F.col("text"), terms).alias("m")).first()["m"]
    assert got == expected


def test_rule_tables_and_blocking(spark):
    updates = [("a:b", "blocked"), ("a:c", "no"), ("a:d", ""), ("a:e", "blocked"), ("a:e", None),
               ("a:f", None), ("a:f", "blocked"), ("a:null", "blocked"), ("null:g", "blocked"),
               ("x:y:z", "blocked"), (None, "blocked")]
    blocks = changelog(spark, [(i, k, v) for i, (k, v) in enumerate(updates)])
    words = changelog(spark, [(0, "red", "yes"), (1, "red", "no"), (2, "blue", "no"), (3, "blue", "yes"),
                              (4, "gray", "yes"), (5, "gray", None), (6, "pink", "YES"), (7, "teal", "yes ")])
    cases = [("a", "b", False), ("b", "a", True), ("a", "B", True), ("a", "c", False), ("a", "d", False),
             ("a", "e", True), ("a", "f", False), ("a", None, False), ("b", None, True), (None, "g", False),
             ("x:y", "z", False), ("x", "y:z", False)]
    rows = []
    for i, (receiver, sender, _) in enumerate(cases):
        rows.append((100 + i, sender, _payload("red blue gray pink teal", receiver)))
    out = by_key(moderate(message_log(spark, rows), load_rules(blocks, words)).collect(), "seq")
    for i, (_, _, kept) in enumerate(cases):
        assert (100 + i in out) == kept, cases[i]
    assert {v["text"] for v in out.values()} == {"red **** gray pink teal"}
    assert latest_by_key(blocks).where(F.col("key") == "a:e").count() == 0


def test_active_terms_order_and_lengths(spark):
    words = changelog(spark, [(0, "zed", "yes"), (1, "Zed", "yes"), (2, "😀", "yes"), (3, "", "yes"),
                              (4, "é", "yes"), (5, "off", "Yes")])
    rows = ranked_terms(latest_by_key(words)).orderBy("position").collect()
    assert [(r["term"], r["position"], r["mask_length"]) for r in rows] == [
        ("", 1, 0), ("Zed", 2, 3), ("zed", 3, 3), ("é", 4, 1), ("😀", 5, 2)]


# Payloads made up for the test, several deliberately broken (bad JSON, invalid UTF-8).
DECODE_CASES = [
    (b'{"text":"a","receiver":"b"}', "ok", "a", "b"),
    (b'{"text":"a"}', "ok", "a", None),
    (b"{}", "ok", None, None),
    (b'{"text":12,"receiver":true}', "ok", "12", "true"),
    (b'{"text":-0.0,"receiver":"b"}', "ok", "-0.0", "b"),
    (b'{"text":1e400,"receiver":-1E400}', "ok", "1e400", "-1E400"),
    (b'{"te\\u0078t":2.50,"receiver":"\\"Infinity\\""}', "ok", "2.50", '"Infinity"'),
    (b'{"text":0.1,"text":"0.10"}', "ok", "0.10", None),
    (b'{"text":{"a":1,"a":2}}', "bad_type", None, None),
    (b'{"text":"[x","receiver":[{"a":1,"a":2}]}', "bad_type", None, None),
    (b'{"text":"{a}"}', "ok", "{a}", None),
    (b'{"text":"a"} junk', "ok", "a", None),
    (b'{"te\\nxt":"a"}', "unknown_field", None, None),
    (b'{,"text":"a"}', "malformed", None, None),
    (b'{"receiver" : "b\\\\", "text" : "\\"receiver\\":1"}}', "ok", '"receiver":1', "b\\"),
    (b'  {"receiver": "r",\n "text": "\\u043a\\u0440"}', "ok", "кр", "r"),
    (b'{"text":null,"receiver":"b"}', "ok", None, "b"),
    (None, "empty", None, None),
    (b"", "empty", None, None),
    (b"null", "empty", None, None),
    (b'{"text":"a","receiver":"b","x":1}', "unknown_field", None, None),
    (b'{"Text":"a"}', "unknown_field", None, None),
    (b'{"text":{"a":1},"receiver":"b"}', "bad_type", None, None),
    (b'{"text":[1],"receiver":"b"}', "bad_type", None, None),
    (b'{"text":"[1]","receiver":"{}"}', "ok", "[1]", "{}"),
    (b"{'text':'a'}", "malformed", None, None),
    (b'[{"text":"a"}]', "malformed", None, None),
    (b'{"text":', "malformed", None, None),
    (b" ", "malformed", None, None),
    (b'{"text":"\xff\xfe broken","receiver":"x"}', "malformed", None, None),
    (b"text=abc", "malformed", None, None),
]


def test_decode_statuses(spark):
    raw = message_log(spark, [(i, "s", v) for i, (v, *_rest) in enumerate(DECODE_CASES)])
    got = by_key(decode_messages(raw).collect(), "seq")
    for i, (_, status, text, receiver) in enumerate(DECODE_CASES):
        assert (got[i]["status"], got[i]["text"], got[i]["receiver"]) == (status, text, receiver), DECODE_CASES[i]


def test_fail_mode_stops_at_bad_record(spark):
    raw = message_log(spark, [(0, "s", b'{"text":"a"}'), (1, "s", b"[1]")])
    with pytest.raises(Exception, match="undecodable"):
        decode_messages(raw, on_error="fail").collect()


def test_encode_round_trip(spark):
    msgs = spark.createDataFrame(
        [(1, "s", "b", None), (2, None, None, 'quote " and \\ and \n and ✨'), (3, "x", "", "")],
        "seq BIGINT, sender STRING, receiver STRING, text STRING")
    enc = by_key(encode_messages(msgs).collect(), "seq")
    assert json.loads(enc[1]["value"]) == {"text": None, "receiver": "b"}
    assert list(json.loads(enc[1]["value"]).keys()) == ["text", "receiver"]
    raw = message_log(spark, [(r["seq"], r["key"], r["value"]) for r in enc.values()])
    back = by_key(decode_messages(raw).collect(), "seq")
    for r in msgs.collect():
        assert back[r["seq"]]["status"] == "ok"
        assert (back[r["seq"]]["text"], back[r["seq"]]["receiver"]) == (r["text"], r["receiver"])


def test_terms_are_ranked_across_partitions(spark):
    # Made-up terms, some differing only in case, one outside the BMP.
    terms = ["zeta", "Zeta", "a", "é", "😀", "mid", "b c", "", "aa"]
    words = changelog(spark, [(i, t, "yes") for i, t in enumerate(terms)] + [(99, "off", "no")])
    got = {r["term"]: r["position"] for r in ranked_terms(latest_by_key(words), partitions=3).collect()}
    assert got == {t: i + 1 for i, t in enumerate(sorted(terms, key=str.encode))}
