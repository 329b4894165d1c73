"""Exact, near, line and substring de-duplication against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from unittest import mock

import numpy as np
import pandas as pd
import pytest
import xxhash
from rows import SCHEMA, documents, odd_texts

from quietwire.llm import exact_dedup, golomb, hash_filter, line_dedup, simhash, substring_dedup, suffix_array


def test_golomb_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 48, n).astype(np.uint64))
        assert (golomb.decode(golomb.encode(values)) == values).all()
    dense = np.arange(100, dtype=np.uint64)
    assert (golomb.decode(golomb.encode(dense)) == dense).all()


def test_exact_duplicates(spark):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        r = rows[i + 1]
        assert (r["keep_id"], r["group_size"]) == (normal.index(t) + 1, normal.count(t))
        assert r["kept"] == (r["keep_id"] == i + 1)
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (6, "c")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["keep_id"] or 0, r["kept"]) for r in got) == [
        (0, False), (0, True), (5, False), (5, False), (5, True), (6, True)]


def _fingerprint(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = odd_texts()
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    for i, p in enumerate(prints):
        assert got[i + 1]["fingerprint"] & (2**64 - 1) == p
        assert got[i + 1]["component_id"] == group.index(group[i]) + 1
    kept = simhash.keep_one_per_group(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({group.index(g) + 1 for g in group})


@pytest.mark.parametrize("bits", [1, 4, 6])
def test_links_connect_all_close_fingerprints(spark, bits):
    rng = np.random.default_rng(bits)
    centres = rng.integers(0, 2**63, 6)
    values = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (120, 2))}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in simhash.fingerprint_links(df, bits).collect():
        root[max(find(a), find(b))] = min(find(a), find(b))
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                assert find(a) == find(b)


def test_repeated_chunks(spark):
    passage = "\n".join(f"line {i} of a shared passage" for i in range(12))
    texts = [passage, "before\n" + passage + "\nafter", None, "", "\n\n\n\n\n", "\n\n\n\n\n", "alone\nhere", passage + "\n" + passage]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert got[1]["text"] == passage
    cut = got[2]["text"].split("\n")
    assert cut[0] == "before" and cut[-1] == "after" and len(cut) < 14 and got[2]["n_removed"] > 0
    assert [got[i]["text"] for i in (3, 4, 5, 6, 7)] == texts[2:7]
    assert len(got[8]["text"]) < len(passage)


def test_short_passages_are_removed_whole(spark):
    texts, wanted = [], []
    for n in range(2, 9):
        passage = "\n".join(f"line {i} of the passage of {n}" for i in range(n))
        texts += [f"start {n}\n{passage}\nend {n}", f"other start {n}\n{passage}\nother end {n}"]
        wanted += [texts[-2], f"other start {n}\nother end {n}"]
    texts += ["one\n\ntwo\nlonely", "\nnew\none\n\ntwo", "lonely\nlast", "same\n" * 4 + "x", "again\n" * 30 + "x"]
    # A line that repeats in place is cut into passages of 4, 3, 3 ... and 2 lines; one of each length stays.
    wanted += [texts[-5], "\nnew", "lonely\nlast", texts[-2], "again\n" * (4 + 3 + 2) + "x"]
    got = line_dedup.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == wanted
    assert [r["n_removed"] for r in got[:14]] == [k for n in range(2, 9) for k in (0, n)]


def test_removed_passages_stand_whole_in_one_document(spark):
    texts = ["b\nc", "a\nb\nc\nend1", "start2\na\nb\nend2"]
    got = [r["text"] for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()]
    assert any("a\nb" in t for t in got) and any("b\nc" in t for t in got)

    # Passages of 2 to 8 lines between lines of their own, some also shared in part.
    rng = random.Random(5)
    passages = [[f"{i} {j} {rng.random()}" for j in range(rng.randint(2, 8))] for i in range(40)]
    texts, shared, found = [], 0, 0
    for n in range(160):
        lines = [f"own {n}"]
        for passage in rng.sample(passages, 2):
            start = rng.choice([0, 0, 0, 0, len(passage) // 2])
            lines += [*passage[start:], f"own {n} {rng.random()}"]
        texts.append("\n".join(lines))
    got = line_dedup.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    whole = ["\n" + r["text"] + "\n" for r in got]
    for passage in passages:
        block = "\n" + "\n".join(passage) + "\n"
        before = sum(block in "\n" + t + "\n" for t in texts)
        shared += max(before - 1, 0)
        found += max(before - 1, 0) - max(sum(block in t for t in whole) - 1, 0)
        for a, b in zip(passage, passage[1:], strict=False):
            assert any(a in t for t in whole) and any(b in t for t in whole)
    assert found / shared >= 0.9


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(100):
        s = np.append(rng.integers(1, rng.integers(2, 5) + 1, rng.integers(2, 60)), 0)
        assert suffix_array.suffix_array(s, 100).tolist() == sorted(range(len(s)), key=lambda i, s=s: s[i:].tolist())


def test_repeated_strings(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_strings(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        own = [raw[j:j + 50] for j in range(len(raw) - 49)]
        for j, w in enumerate(own):
            if w in seen:
                gone[j:j + 50] = b"\1" * 50
        seen |= set(own)
        r = got[i + 1]
        assert (r["n_bytes"], r["n_removed"]) == (len(raw), sum(gone))
        assert r["n_spans"] == len([x for x in bytes(gone).split(b"\0") if x])
        assert bytes(r["kept"]) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)


def test_hash_filter_never_misses(spark):
    values = np.random.default_rng(5).integers(-2**62, 2**62, 3000)
    bits = hash_filter.build_filter(spark.createDataFrame([(int(v),) for v in values], "hash long"))
    assert hash_filter.may_contain(bits, values).all()
    assert hash_filter.may_contain(bits, values + 1).mean() < 0.2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (exact_dedup.exact_duplicates, simhash.near_duplicates, simhash.keep_one_per_group,
                line_dedup.remove_repeated_chunks, substring_dedup.remove_repeated_strings):
        assert job(none).count() == 0


def test_equal_extracts_travel_once():
    """A passage that fills many texts is sent once for all of them, with every place."""
    texts = pd.Series(["to be or not " * 40] * 50)  # made up for the test
    batch = pd.DataFrame({"id": range(50), "print": range(50), "text": texts})
    every = mock.Mock(value=np.full(1 << 12, 255, dtype=np.uint8))
    rows = pd.concat(substring_dedup._extracts(every, 50)(iter([batch])))
    places = rows["places"].str.len().sum() // substring_dedup.PLACE_BYTES
    assert len(rows) < 20 and places > 50 * 10
    assert not rows.duplicated(["anchor", "bytes"]).any()
