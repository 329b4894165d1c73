"""Disguised terms, payload shapes, shifts, previews and similar lists against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import unicodedata

import model
import pytest
from pyspark.sql import functions as F
from quietwire.operators.masking import TermIndex, mask_column
from quietwire.plans import graphs


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_similar_lists_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [f"s{i}" for i in range(30)]
    lists = {f"r{i:03}": sorted(set(rng.sample(base[: rng.choice([4, 5, 6, 12, 30])], rng.choice([1, 3, 4])) if i % 3
                                    else [s for s in base[:12] if rng.random() < 0.93])) for i in range(90)}
    group = {r: r for r in lists}
    for a in lists:
        for b in lists:
            x, y = set(lists[a]), set(lists[b])
            if 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {r: low if g == high else g for r, g in group.items()}
    sizes = list(group.values())
    got = graphs.similar_lists(spark.createDataFrame(list(lists.items()), "receiver string, senders array<string>")).collect()
    assert {r["receiver"]: (r["group_id"], r["size"]) for r in got} == {r: (g, sizes.count(g)) for r, g in group.items()}


def test_texts_masked_together_do_not_touch_each_other(spark):
    """Terms that would match across two texts, that overlap themselves, or that need an earlier mask."""
    texts = ["xab", "cab", None, "", "aaaaa", "Zxyn ab", "\U0001F600b ab\0", "b"]
    terms = ["aa", "bc", "ab", "z**n", "xy", "\U0001F600"]
    listed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, text string").coalesce(1)
    index = TermIndex(spark, terms, {t: [3] if t == "ab" else [-1] for t in terms})
    rows = listed.select("seq", mask_column(F.col("text"), terms).alias("fold"), index.masked(F.col("text")).alias("all"),
                         index.masked_at(F.col("text"), F.col("seq")).alias("then")).orderBy("seq").collect()
    assert [r["all"] for r in rows] == [r["fold"] for r in rows]
    assert [r["all"] for r in rows] == ["x**", "c**", None, "", "****a", "**** **", "**b **\0", "b"]
    assert [r["then"] for r in rows][:2] == ["xab", "cab"] and rows[5]["then"] == "**** **"
