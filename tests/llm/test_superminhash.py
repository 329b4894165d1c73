"""SuperMinHash groups against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from rows import documents, odd_texts, sentence

from quietwire.llm import superminhash

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(texts: list, percent: int) -> dict:
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i + 1: (len(sets[i]), group[i] + 1) for i in range(len(texts))}


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = sentence(rng, words=1)
    return " ".join(words)


def check(spark, texts, percent):
    got = superminhash.near_duplicates(documents(spark, texts).repartition(6), percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(texts, percent)


def test_odd_texts(spark):
    check(spark, odd_texts(), 85)


@pytest.mark.parametrize("tile", [400_000, 600])
def test_one_large_group_with_strays(spark, monkeypatch, tile):
    monkeypatch.setattr(superminhash, "TILE", tile)
    rng = random.Random(4)
    base = sentence(rng, words=150)
    # Copies with up to four changes: those with many are similar to some copies only, or to none.
    texts = [edited(rng, base, rng.randrange(5)) for _ in range(150)] + [sentence(rng, words=60) for _ in range(20)]
    chain = [base]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    check(spark, texts + chain, 85)


def test_empty_table(spark):
    assert superminhash.near_duplicates(documents(spark, [])).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    rng = random.Random(6)
    text = sentence(rng)
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text.upper()), (None, None), (7, "")], "doc_id long, text string")
    got = sorted(superminhash.near_duplicates(df).collect(), key=str)
    assert sorted(str(r["component_id"]) for r in got) == ["4", "4", "4", "4", "7", "None"]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for size in (3, 40, 3000):
        common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (2 * size, size, size))
        both = np.concatenate([common, a, common, b])
        signed = superminhash.signatures(both, np.repeat([0, 1], 3 * size), 2, 140)
        assert (signed < np.uint64(140 << 40)).all()
        errors.append(abs((signed[0] == signed[1]).mean() - 0.5))
    assert max(errors) < 0.15
    # Of one shingle, each place holds another step of its permutation.
    alone = superminhash.signatures(np.array([5], dtype=np.uint64), np.array([0]), 1, 140)
    assert sorted((alone[0] >> np.uint64(40)).tolist()) == list(range(140))
