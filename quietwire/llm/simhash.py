"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d``
of their eight bytes, so they share at least ``8 - d`` bytes at the same places.
An inverted index over byte positions finds such pairs: its candidates are tallied
by the number of shared positional bytes, those that reach the guaranteed minimum
are kept, and the differing bits are counted.

A posting list for a single byte would hold 1/256 of all fingerprints, and its
pairs would grow with the square of the input.  The index keys therefore combine
three positional bytes.  The combinations are chosen so that whichever positions
a pair shares, at least one key lies within them.

Copies share one fingerprint and enter the index once.  Within a posting list no
list of all pairs is built: each task reduces its verified links to stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.operators.graph import connected_components
from quietwire.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
#: Posting lists up to this length are compared pair by pair, longer ones by search from a frontier.
SHORT_LIST = 64
#: Up to this many dropped documents are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes."""
    words = (text or "").encode("utf-8").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_digest
    ones, n = np.zeros(64, dtype=np.int64), len(words) - k + 1
    for lo in range(0, n, 65536):  # bounds the memory of very long texts
        hi = min(n, lo + 65536)
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in
                           zip(starts[lo:hi].tolist(), ends[lo + k - 1:hi + k - 1].tolist(), strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 4) -> DataFrame:
    """``id``, ``print`` (a hash of the text) and ``fingerprint`` of every row; a text without words has 0."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "print": batch["print"],
                                "fingerprint": [fingerprint(t, words_per_shingle) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
            .mapInPandas(compute, f"id {kind}, print long, fingerprint long"))


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` of the eight positions contain one of them."""
    size = min(3, shared)
    wanted = {frozenset(c) for c in combinations(range(8), shared)}
    keys = []
    while wanted:  # greedy cover
        best = max(combinations(range(8), size), key=lambda c: sum(w >= set(c) for w in wanted))
        keys.append(best)
        wanted = {w for w in wanted if not w >= set(best)}
    return keys


def _similar(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Tally the shared positional bytes of each pair, then verify the differing bits."""
    differ = a ^ b
    shared = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    hit = shared >= 8 - max_bits
    hit[hit] = np.bitwise_count(differ[hit]) <= max_bits
    return hit


def _search(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a long posting list: each reached value is compared only with those not reached yet."""
    left = values
    while len(left) > 1:
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = _similar(np.full(len(left), frontier.pop()), left, max_bits)
            if near.any():
                found = left[near]
                left = left[~near]
                frontier.extend(found)
                yield np.full(len(found), root), found


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each value to the first of its connected group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = np.split(ends.reshape(-1), 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all() and (label[i] == label[j]).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _link(max_bits: int):
    """Verified links of sorted posting lists; a list that spans batches is joined before it is compared."""
    def links(key: np.ndarray, value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(start, len(key)))
        for s, n in zip(start[size > SHORT_LIST], size[size > SHORT_LIST], strict=True):
            yield from _search(value[s:s + n], max_bits)
        short = np.repeat((size > 1) & (size <= SHORT_LIST), size)
        key, value = key[short], value[short]
        for step in range(1, SHORT_LIST):
            at = np.flatnonzero(key[step:] == key[:-step])
            if not len(at):
                break
            a, b = value[at], value[at + step]
            hit = _similar(a, b, max_bits)
            yield a[hit], b[hit]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = [], []

        def flush(key, value):
            found = list(links(key, value))
            if sum(len(a) for a, _ in found):
                a, b = _stars(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield pd.DataFrame({"src": a.astype(np.int64), "dst": b.astype(np.int64)})

        for batch in batches:
            keys.append(batch["key"].to_numpy())
            values.append(batch["fingerprint"].to_numpy().astype(np.uint64))
            if keys[0][0] == keys[-1][-1]:
                continue  # one list so far
            key, value = np.concatenate(keys), np.concatenate(values)
            cut = int(np.searchsorted(key, key[-1]))  # the last list may go on in the next batch
            yield from flush(key[:cut], value[:cut])
            keys, values = [key[cut:]], [value[cut:]]
        if keys:
            yield from flush(np.concatenate(keys), np.concatenate(values))
    return find


def fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src, dst`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must lie between 0 and 7: beyond that no shared byte is guaranteed")
    keys = []
    for number, places in enumerate(index_positions(8 - max_bits)):
        key = F.lit(number).cast("long")
        for p in places:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)))
        keys.append(key)
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (values.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .repartition(parts, "key").sortWithinPartitions("key")
            .mapInPandas(_link(max_bits), "src long, dst long").distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int, max_bits: int) -> DataFrame:
    """Per row ``id``, ``print`` (a hash of the text), ``fingerprint``, ``component`` and ``component_id``."""
    prints = materialize(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    values = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(materialize(fingerprint_links(values, max_bits), "fingerprint-links"))
    named = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = materialize(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.select("fingerprint", "component").join(smallest, "component")
    return prints.join(lookup, "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest id in its group.

    A null or empty text has fingerprint 0 and is linked like any other.  Rows
    without an id join their group but never name it; a group of such rows only
    has a null ``component_id``.  Repeated rows get equal results, and an empty
    table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, words_per_shingle, max_bits).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The input rows without near duplicates: of each group the row with the smallest id stays.

    Rows without an id come last.  Of rows that repeat id and text one stays.
    """
    groups = materialize(_grouped(docs, id_col, text_col, words_per_shingle, max_bits), "near-duplicates")
    order = F.struct(F.col("id").isNull().alias("late"), "id", "print")
    keepers = groups.groupBy("component").agg(F.min(order).alias("k"), F.count(F.lit(1)).alias("size"))
    judged = groups.join(keepers, "component").withColumn(
        "stays", F.col("id").eqNullSafe(F.col("k.id")) & (F.col("print") == F.col("k.print")))
    rows = materialize(judged.where("size > 1").groupBy("id", "print", "stays").agg(F.count(F.lit(1)).alias("n"))
                       .where(~F.col("stays") | (F.col("n") > 1))
                       .select(F.col("id").alias("__id"), F.col("print").alias("__of"), "stays"), "dropped-documents")

    def matching(df: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        if listed.count() <= BROADCAST_ROWS:
            listed = F.broadcast(listed)
        return df.join(listed, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__of")), how)

    keyed = docs.withColumn("__print", F.xxhash64(text_col))
    kept = matching(keyed, rows.drop("stays"), "left_anti")
    repeated = rows.where("stays").drop("stays")
    if repeated.count():
        kept = kept.unionByName(matching(keyed, repeated, "left_semi").dropDuplicates([id_col, "__print"]))
    return kept.drop("__print")
