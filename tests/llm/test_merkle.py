"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quietwire.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top and each leaf's steps."""
    paths = [[] for _ in hashes]
    under = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(s, min(s + 8, len(hashes))) for s in range(0, len(hashes), 8)]
        for run in runs:
            for i in run:
                step = ("".join(hashes[run.start:i]), "".join(hashes[i + 1:run.stop]))
                for leaf in under[i]:
                    paths[leaf].append(step)
        hashes = [sha("".join(hashes[r.start:r.stop])) for r in runs]
        under = [[leaf for i in r for leaf in under[i]] for r in runs]
    return hashes[0], paths


def expected(rows: list[tuple]) -> dict:
    """Per id: subroot, root and proof of ``id, group, leaf`` rows."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: tree([r[2] for r in members[g]]) for g in groups}
    root, upper = tree([trees[g][0] for g in groups])
    return {(r[0], r[2]): (trees[g][0], root, trees[g][1][i] + upper[k])
            for k, g in enumerate(groups) for i, r in enumerate(members[g])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"a": 9, "b": 65, "": 2, "é": 1}, {f"g{i}": i % 11 + 1 for i in range(20)},
                                   {"big": 600, "small": 3}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), g, sha(str(rng.random()))) for g, n in sizes.items() for _ in range(n)]
    rows[0] = (None, *rows[0][1:])
    df = spark.createDataFrame([(*r, "x", 5) for r in rows], "id long, tag string, leaf string, tree string, place int").repartition(5)
    got = merkle.prove(df, "tag", ["id"]).withColumn("back", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) == want[r["id"], r["leaf"]]
        assert r["back"] == r["root"] and (r["tree"], r["place"]) == ("x", 5)


def test_changed_rows_do_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else f"Text {i}", "en") for i in range(30)] + [(29, "Text 29", "en")],
                                 "doc_id long, text string, lang string")
    leaves = rows.select("*", merkle.digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    proven = merkle.prove(leaves, "lang", ["doc_id"])
    changed = merkle.digest(F.col("doc_id"), F.lower("text"))
    got = proven.select("text", (merkle.fold(changed, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert len(got) == 31 and all(r["same"] == (r["text"] is None) for r in got)


def test_digest_frames_every_value(spark):
    one = spark.createDataFrame([(7, "é", None)], "a long, b string, c string")
    assert one.select(merkle.digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("1:72:é-")


def test_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove(empty, "lang", ["doc_id"]).count() == 0
