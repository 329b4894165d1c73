"""The conversation trie against one built from plain prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quietwire.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows: list[tuple]) -> set:
    convs: dict = {}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    nodes: dict = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for key, members in nodes.items():
        under = [k for k in nodes if k[:len(key)] == key]
        children = [k for k in under if len(k) == len(key) + 1]
        leaves = [k for k in under if not any(o[:len(k)] == k and len(o) > len(k) for o in nodes)]
        saved = sum((len(nodes[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in under if k)
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(key))))
        out.add((min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int, convs: int) -> list[tuple]:
    """Chat turns made up for the test: few different texts, so that openings repeat."""
    rng = random.Random(seed)
    texts = ["hello there", "  ", None, "", "fine\tthanks a lot", "é ü", "bye"]
    return [(c * 7 % 1009, t if t or c % 3 else None, rng.choice(["user", "user", None]), rng.choice(texts[: 2 + t]), 1)
            for c in range(convs) for t in range(rng.randrange(1, 6))]


@pytest.mark.parametrize("container", [4096, 20, 1])
def test_nodes_equal_plain_prefixes(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    rows = made_up(3, 150)
    rows += [(5000 + i, t, "user", f"same {t}", 1) for i in range(40) for t in range(3)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = [tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.sequences(df)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    df = spark.createDataFrame([(2, [], []), (1, [], [])], "conv_id long, ids array<binary>, words array<int>")
    assert [tuple(r) for r in prefix_trie.prefix_trie(df).collect()] == [
        (1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())]


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(prefix_trie.sequences(spark.createDataFrame([], SCHEMA))).count() == 0
