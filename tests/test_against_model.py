"""Whole-table comparisons with the brute-force Python model (small and odd tables)."""

from __future__ import annotations

import contextlib
import io
import os

import model
import pytest

from quietwire.plans import moderation as mod


def _logs(d):
    return (model.load(os.path.join(d, "message_log.parquet")),
            model.load(os.path.join(d, "block_log.parquet")),
            model.load(os.path.join(d, "term_log.parquet")))


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return d, _logs(d)


def test_decode(spark, case):
    d, (msgs, _, _) = case
    want = model.decoded(msgs)
    got = {r["seq"]: r.asDict() for r in mod.decode_messages_job(spark, d).collect()}
    assert got.keys() == want.keys()
    for seq, w in want.items():
        g = got[seq]
        assert (g["status"], g["sender"], g["receiver"], g["text"]) == \
            (w["status"], w["sender"], w["receiver"], w["text"]), seq


def test_snapshots(spark, case):
    d, (_, blocks, terms) = case
    for job, log in ((mod.block_snapshot, blocks), (mod.term_snapshot, terms)):
        got = {r["key"]: (r["value"], r["seq"]) for r in job(spark, d).collect()}
        assert got == model.snapshot(log)


def test_moderate_batch(spark, case):
    d, (msgs, blocks, terms) = case
    want = model.moderate(msgs, blocks, terms)
    got = {r["seq"]: r.asDict() for r in mod.moderate_batch(spark, d).collect()}
    assert got.keys() == want.keys()
    for seq, w in want.items():
        assert got[seq]["text"] == w["text"], seq
        assert (got[seq]["sender"], got[seq]["receiver"]) == (w["sender"], w["receiver"])


def test_tap_counts(spark, case):
    d, (msgs, blocks, terms) = case
    taps = {r["tap"]: r["records"] for r in mod.tap_counts(spark, d).collect()}
    ok = sum(1 for m in model.decoded(msgs).values() if m["status"] == "ok")
    assert taps == {"received": ok, "delivered": len(model.moderate(msgs, blocks, terms))}


def test_moderate_batch_without_broadcast(spark, odd_dir):
    """A block list over the broadcast limit is joined by sort-merge, with the same result."""
    msgs, blocks, terms = _logs(odd_dir)
    want = model.moderate(msgs, blocks, terms)
    spark.conf.set("quietwire.broadcast.maxBytes", "0")
    try:
        rules = mod._rules(spark, odd_dir)
        assert not rules.broadcast_blocks
        out = mod.moderate(mod._records(spark, odd_dir), rules)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            out.explain()
        assert "SortMergeJoin" in buf.getvalue() and "BroadcastHashJoin" not in buf.getvalue()
        got = {r["seq"]: r["text"] for r in out.collect()}
    finally:
        spark.conf.unset("quietwire.broadcast.maxBytes")
    assert got == {k: v["text"] for k, v in want.items()}


def test_term_table_masking_matches_inline_on_real_terms(spark, odd_dir):
    """The join-based path for huge term lists gives the same texts as the inline fold."""
    from pyspark.sql import functions as F

    from quietwire.operators.masking import collect_terms, mask_column, mask_with_term_table

    terms = collect_terms(mod.active_terms(spark, odd_dir))
    ok = mod.ok_messages(mod.decoded_messages(mod._records(spark, odd_dir))).select("seq", "text")
    table = spark.createDataFrame([(t,) for t in terms], "term STRING")
    for gram in (3, 4):
        got = {r["seq"]: r["text"] for r in mask_with_term_table(ok, table, gram=gram).collect()}
        want = {r["seq"]: r["m"] for r in ok.select("seq", mask_column(F.col("text"), terms).alias("m")).collect()}
        assert got == want


def test_moderation_with_term_table_path(spark, odd_dir):
    """With inlining switched off, moderation masks through the term-table join, same result."""
    from oracle import compare

    msgs, blocks, terms = _logs(odd_dir)
    want = model.moderate(msgs, blocks, terms)
    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        rules = mod._rules(spark, odd_dir)
        assert rules.terms is None and rules.term_table is not None
        got = {r["seq"]: r["text"] for r in mod.moderate_batch(spark, odd_dir).collect()}
        assert compare(mod.moderation_audit(spark, odd_dir), mod.MODERATION_AUDIT_SQL, odd_dir) == ""
    finally:
        spark.conf.unset("quietwire.terms.maxInline")
    assert got == {k: v["text"] for k, v in want.items()}


def test_replay_with_term_table_path(spark, odd_dir):
    """Replay finds candidate terms through the join when the vocabulary is not inlined."""
    from oracle import compare

    from quietwire.plans import replay

    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        assert compare(replay.moderate_asof(spark, odd_dir), replay.MODERATE_ASOF_SQL, odd_dir) == ""
    finally:
        spark.conf.unset("quietwire.terms.maxInline")


def test_term_hits_with_term_table_path(spark, odd_dir):
    """Per-term step counts through the join path equal the reference SQL."""
    from oracle import compare

    from quietwire.plans import reports

    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        assert compare(reports.term_hits(spark, odd_dir), reports.TERM_HITS_SQL, odd_dir) == ""
    finally:
        spark.conf.unset("quietwire.terms.maxInline")


def test_rule_drift_compares_outcomes_without_a_join_of_messages(spark, odd_dir):
    from pyspark.sql import functions as F

    from oracle import compare
    from quietwire.plans import replay

    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        drift = replay.rule_drift(spark, odd_dir)
        assert compare(drift, replay.RULE_DRIFT_SQL, odd_dir) == ""
        assert "SortMergeJoin" not in drift.select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("quietwire.terms.maxInline")


@pytest.mark.parametrize("job", ["moderate_asof", "rule_drift", "term_hits", "moderate_batch"])
def test_terms_beyond_one_index_are_joined(spark, odd_dir, job):
    from unittest import mock

    from oracle import compare
    from quietwire.operators import masking
    from quietwire.plans import replay, reports

    module = next(m for m in (replay, reports, mod) if hasattr(m, job))
    spark.conf.set("quietwire.terms.maxInline", "0")
    try:
        with mock.patch.object(masking, "MAX_AUTOMATON_CHARS", -1):
            assert compare(getattr(module, job)(spark, odd_dir), getattr(module, f"{job.upper()}_SQL"), odd_dir) == ""
    finally:
        spark.conf.unset("quietwire.terms.maxInline")


def test_hour_and_day_buckets_ignore_session_time_zone(spark, odd_dir):
    """UTC hours and days come out the same under a +05:30 session time zone."""
    from pyspark.sql import functions as F

    from quietwire.plans import reports, sketches

    def snapshot():
        hourly = {tuple(r) for r in reports.hourly_traffic(spark, odd_dir)
                  .select(F.unix_seconds("hour"), "records", "ok", "blocked").collect()}
        daily = {tuple(r) for r in reports.daily_active_senders(spark, odd_dir).collect()}
        approx = {tuple(r) for r in sketches.approx_daily_senders(spark, odd_dir).collect()}
        return hourly, daily, approx

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
