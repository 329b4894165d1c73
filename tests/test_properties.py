"""Generated cases: the fold against a Python model, and laws the jobs must keep."""

from __future__ import annotations

import json
import random
from unittest import mock

import model
import pytest
from helpers import changelog, message_log
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quietwire.operators import ordered
from quietwire.operators.masking import _fold, mask_column, mask_with_term_table, prepare, term_array
from quietwire.operators.wire import decode_messages, encode_messages
from quietwire.plans.moderation import moderate
from quietwire.plans.replay import moderate_asof_frames
from quietwire.plans.rules import load_rules

# Texts and terms are generated for the test (made up) from a small alphabet that
# makes overlaps, case variants, regex metacharacters, non-ASCII letters,
# decomposed accents and characters outside the BMP likely.
ALPHABET = "abAB*.$\\E(|[ кК" + "é" + "é" + "😀"
texts = st.text(alphabet=ALPHABET, max_size=12)
term_lists = st.lists(st.text(alphabet=ALPHABET, max_size=4), max_size=5, unique=True)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(cases=st.lists(st.tuples(term_lists, texts), min_size=1, max_size=8))
def test_fold_matches_python_model(spark, cases):
    for terms, _ in cases:
        rows = [(i, t) for i, (ts, t) in enumerate(cases) if ts == terms]
        df = spark.createDataFrame(rows, "i INT, text STRING")
        got = {r["i"]: r["m"] for r in df.select("i", mask_column(F.col("text"), terms).alias("m")).collect()}
        ordered = sorted(terms, key=lambda t: t.encode("utf-8"))
        for i, text in rows:
            want = model.mask(text, ordered)
            assert got[i] == want, (terms, text)
            assert model.utf16_len(got[i]) == model.utf16_len(text)


@SETTINGS
@given(terms=term_lists, batch=st.lists(texts, min_size=1, max_size=10))
def test_prefilter_changes_nothing(spark, terms, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text STRING")
    prepared = prepare(terms)
    if not prepared:
        return
    unfiltered = _fold(F.col("text"), term_array(prepared))
    rows = df.select(mask_column(F.col("text"), terms).alias("a"), unfiltered.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts),
                               st.one_of(st.none(), texts)), min_size=1, max_size=8))
def test_decode_inverts_encode(spark, rows):
    msgs = spark.createDataFrame([(i, s, r, t) for i, (s, r, t) in enumerate(rows)],
                                 "seq BIGINT, sender STRING, receiver STRING, text STRING")
    enc = encode_messages(msgs).collect()
    raw = message_log(spark, [(r["seq"], r["key"], r["value"]) for r in enc])
    back = {r["seq"]: r for r in decode_messages(raw).collect()}
    for i, (s, r, t) in enumerate(rows):
        assert back[i]["status"] == "ok"
        assert (back[i]["sender"], back[i]["receiver"], back[i]["text"]) == (s, r, t)


NAMES = ["a", "b", "c", "A", "a:b"]


@SETTINGS
@given(blocks=st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES),
                                 st.sampled_from([None, "x", "", "no"])), max_size=8),
       flags=st.lists(st.tuples(st.sampled_from(["ab", "b", "A", "*", "ba"]),
                                st.sampled_from([None, "yes", "no", "YES"])), max_size=8),
       msgs=st.lists(st.tuples(st.sampled_from(NAMES + [None]), st.sampled_from(NAMES + [None]), texts),
                     min_size=1, max_size=8))
def test_replay_equals_batch_when_rules_come_first(spark, blocks, flags, msgs):
    block_rows = [(i, f"{r}:{s}", v) for i, (r, s, v) in enumerate(blocks)]
    term_rows = [(100 + i, k, v) for i, (k, v) in enumerate(flags)]
    msg_rows = [(1000 + i, s, json.dumps({"text": t, "receiver": r})) for i, (s, r, t) in enumerate(msgs)]
    bl, tl = changelog(spark, block_rows), changelog(spark, term_rows)
    raw = message_log(spark, msg_rows)
    now = {r["seq"]: r["text"] for r in moderate(raw, load_rules(bl, tl, checkpoint=False)).collect()}
    then = {r["seq"]: r["text"] for r in moderate_asof_frames(raw, bl, tl, width=64).collect()}
    assert now == then
    logs = [{"seq": s, "key": k, "value": v} for s, k, v in block_rows]
    terms = [{"seq": s, "key": k, "value": v} for s, k, v in term_rows]
    raw_rows = [{"seq": s, "ts": None, "key": None if k is None else k.encode(), "value": v.encode()}
                for s, k, v in msg_rows]
    want = model.moderate(raw_rows, logs, terms)
    assert now == {k: v["text"] for k, v in want.items()}


@SETTINGS
@given(data=st.data(), packed=st.sampled_from([1_000_000, 0]))
def test_replay_with_rules_between_messages(spark, data, packed):
    names, n = st.sampled_from(NAMES), data.draw(st.integers(1, 24))
    blocks, terms, msgs = [], [], []
    for seq in range(n):
        kind = data.draw(st.sampled_from("btmm"))
        if kind == "b":
            blocks.append((seq, f"{data.draw(names)}:{data.draw(names)}", data.draw(st.sampled_from([None, "x", "", "no"]))))
        elif kind == "t":
            terms.append((seq, data.draw(st.sampled_from(["ab", "b", "A", "*"])), data.draw(st.sampled_from([None, "yes", "no"]))))
        else:
            msgs.append((seq, data.draw(names), json.dumps({"text": data.draw(texts), "receiver": data.draw(names)})))
    with mock.patch.object(ordered, "MAX_PACKED", packed):
        got = moderate_asof_frames(message_log(spark, msgs), changelog(spark, blocks), changelog(spark, terms), width=5).collect()
    rule_rows = [[{"seq": s, "key": k, "value": v} for s, k, v in log] for log in (blocks, terms)]
    raw = [{"seq": s, "ts": None, "key": k.encode(), "value": v.encode()} for s, k, v in msgs]
    assert {r["seq"]: r["text"] for r in got} == {k: v["text"] for k, v in model.moderate_asof(raw, *rule_rows).items()}


@SETTINGS
@given(terms=term_lists, batch=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=10),
       gram=st.sampled_from([1, 2, 3]), max_chars=st.sampled_from([-1, 1000]))
def test_term_table_path_equals_inline_fold(spark, terms, batch, gram, max_chars):
    msgs = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "seq BIGINT, text STRING")
    table = spark.createDataFrame([(t,) for t in terms], "term STRING")
    got = {r["seq"]: r["text"] for r in mask_with_term_table(msgs, table, gram=gram, max_chars=max_chars).collect()}
    want = {r["seq"]: r["m"] for r in msgs.select("seq", mask_column(F.col("text"), terms).alias("m")).collect()}
    assert got == want


@pytest.mark.parametrize("max_chars", [10**7, 0])
def test_many_short_and_long_terms(spark, max_chars):
    """100,000 terms made up for the test, half of them with two characters, give the same text as the fold."""
    short = [chr(0x4E00 + i // 250) + chr(0x4E00 + i % 250) for i in range(50_000)]
    terms = short + [f"term{i:05x}" for i in range(50_000)]
    rng = random.Random(5)
    batch = ["".join(rng.choice(["a ", "x", *rng.sample(terms, 3)]) for _ in range(12)) for _ in range(60)]
    msgs = spark.createDataFrame([(i, t.replace("term", "TERM")) for i, t in enumerate(batch)], "seq BIGINT, text STRING")
    got = mask_with_term_table(msgs, spark.createDataFrame([(t,) for t in terms], "term STRING"), max_chars=max_chars).collect()
    ordered = sorted(terms, key=str.encode)
    for r in got:
        text = batch[r["seq"]].replace("term", "TERM")
        assert r["text"] == model.mask(text, [t for t in ordered if t in text.lower()])
