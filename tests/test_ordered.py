"""The seq-bucketed operators against brute force, with one key holding a third of the rows."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from quietwire.operators.ordered import asof_latest, bucket_width, running_max_before


def _data(seed: int = 3):
    rng = random.Random(seed)
    keys = ["hot"] * 300 + [f"k{i}" for i in range(600)]
    probes = [(rng.choice(keys), s) for s in range(0, 9000, 10)]
    updates = [(rng.choice(["hot", "hot", "k1", "k2", "k3"]), rng.randrange(0, 9000), rng.choice([None, "x", "y"]))
               for _ in range(400)]
    return probes, updates


def _brute(probes, updates, descending=False):
    by_key = {}
    for k, s, v in updates:
        by_key.setdefault(k, []).append((s, v))
    out = {}
    for k, s in probes:
        ups = sorted(by_key.get(k, []))
        seqs = [u[0] for u in ups]
        if descending:
            i = bisect.bisect_right(seqs, s)
            out[(k, s)] = ups[i] if i < len(ups) else None
        else:
            i = bisect.bisect_left(seqs, s)
            out[(k, s)] = ups[i - 1] if i > 0 else None
    return out


def test_asof_latest_hot_key_both_directions(spark):
    probes, updates = _data()
    # Make update seqs distinct so "the latest" is unambiguous.
    seen, uniq = set(), []
    for k, s, v in updates:
        if s not in seen:
            seen.add(s)
            uniq.append((k, s, v))
    p = spark.createDataFrame(probes, "key STRING, seq BIGINT")
    u = spark.createDataFrame(uniq, "key STRING, seq BIGINT, value STRING")
    width = 500
    hot_buckets = p.where(F.col("key") == "hot").select(F.floor(F.col("seq") / width)).distinct().count()
    assert hot_buckets > 10
    for descending in (False, True):
        got = {(r["key"], r["seq"]): (None if r["prior"] is None else (r["prior"]["seq"], r["prior"]["value"]))
               for r in asof_latest(p, u, by=["key"], width=width, carry=["value"],
                                    descending=descending).collect()}
        assert got == _brute(probes, uniq, descending)


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(s, rng.randrange(0, 10_000)) for s in range(0, 5000, 7)]
    df = spark.createDataFrame(rows, "seq BIGINT, v BIGINT")
    width = bucket_width(df.select("seq"), rows_per_bucket=50)
    got = {r["seq"]: r["prior_max"] for r in running_max_before(df, "v", width).collect()}
    best, want = None, {}
    for s, v in rows:
        want[s] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_count_before_matches_brute_force(spark):
    from quietwire.plans.reports import count_before

    rng = random.Random(11)
    events = [(rng.choice(["hot"] * 5 + ["a", "b"]), s) for s in rng.sample(range(0, 20000), 3000)]
    probes = [(rng.choice(["hot", "a", "c"]), s) for s in rng.sample(range(0, 20000), 200)]
    ev = spark.createDataFrame(events, "key STRING, seq BIGINT")
    pr = spark.createDataFrame(probes, "key STRING, seq BIGINT")
    got = {(r["key"], r["seq"]): r["before"] for r in count_before(pr, ev, width=700).collect()}
    want = {(k, s): sum(1 for ek, es in events if ek == k and es < s) for k, s in probes}
    assert got == want
