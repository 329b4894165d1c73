"""Approximate reports checked against exact answers within their stated error."""

from __future__ import annotations

import collections
import math
import os

import model
import pytest

from quietwire.plans import moderation, sketches


@pytest.fixture(scope="module")
def ok_rows(medium_dir):
    msgs = model.load(os.path.join(medium_dir, "message_log.parquet"))
    return [m for m in model.decoded(msgs).values() if m["status"] == "ok"]


def test_distinct_receivers(spark, medium_dir, ok_rows):
    exact = collections.defaultdict(set)
    for m in ok_rows:
        if m["sender"] is not None:
            exact[m["sender"]]
            if m["receiver"] is not None:
                exact[m["sender"]].add(m["receiver"])
    got = {r["sender"]: r["receivers"] for r in sketches.approx_distinct_receivers(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for s, rs in exact.items():
        x = len(rs)
        assert abs(got[s] - x) <= max(2, 0.15 * x)
        close += abs(got[s] - x) <= max(1, 0.10 * x)
    assert close >= 0.95 * len(exact)


def test_length_quantiles(spark, medium_dir, ok_rows):
    by_hour = collections.defaultdict(list)
    for m in ok_rows:
        if m["text"] is not None:
            by_hour[m["ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(len(m["text"]))
    got = {r["hour"]: r for r in sketches.approx_length_quantiles(spark, medium_dir).collect()}
    assert got.keys() == by_hour.keys()
    for hour, lengths in by_hour.items():
        n = len(lengths)
        assert got[hour]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            p = got[hour][col]
            assert p in lengths
            assert sum(v <= p for v in lengths) >= (q - 0.01) * n
            assert sum(v < p for v in lengths) <= (q + 0.01) * n


def test_heavy_senders(spark, medium_dir, ok_rows):
    counts = collections.Counter(m["sender"] for m in ok_rows if m["sender"] is not None)
    total = len(ok_rows)
    got = {r["sender"]: r["messages"] for r in sketches.heavy_senders_approx(spark, medium_dir).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
    for s, est in got.items():
        assert counts[s] >= 0.009 * total
        assert abs(est - counts[s]) <= 0.001 * total


def test_daily_senders(spark, medium_dir, ok_rows):
    exact = collections.defaultdict(set)
    for m in ok_rows:
        exact[m["ts"].date()]
        if m["sender"] is not None:
            exact[m["ts"].date()].add(m["sender"])
    got = {r["day"]: r["senders"] for r in sketches.approx_daily_senders(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    for day, senders in exact.items():
        assert abs(got[day] - len(senders)) <= max(2, 0.05 * len(senders))


def test_sample_is_reproducible_and_sized(spark, medium_dir):
    full = {r["seq"]: r.asDict() for r in moderation.moderate_batch(spark, medium_dir).collect()}
    a = sketches.sample_delivered(spark, medium_dir, seed=7).collect()
    b = sketches.sample_delivered(spark, medium_dir, seed=7).collect()
    c = sketches.sample_delivered(spark, medium_dir, seed=8).collect()
    assert sorted(r["seq"] for r in a) == sorted(r["seq"] for r in b)
    assert sorted(r["seq"] for r in a) != sorted(r["seq"] for r in c)
    n = len(full)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    for r in a:
        assert full[r["seq"]] == r.asDict()
