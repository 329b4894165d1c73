"""Near-duplicate texts by the similarity of their word shingles, found with SuperMinHash.

A text is the set of its distinct shingles of ``words`` consecutive words.  SuperMinHash
gives every shingle a random permutation of the places of the signature: in step ``i``
the shingle bids ``i`` plus a fraction for the ``i``-th place of its permutation, and
each place keeps its lowest bid.  Bids of one shingle are correlated, which makes the
share of equal places a better estimate of the similarity than independent hashes do, and
once every place holds a bid below ``i``, later steps cannot change it, so most texts
need only a few of them.

Texts whose signatures agree in a whole band of places are candidates.  The number of
bands makes the chance to miss a pair at the threshold smaller than ``MISS``.

1. Equal sets are one class from the start, however many texts share it.
2. In each bucket (texts that agree in a band) all texts are compared with one of them,
   on their full sets, and linked texts are grouped by union-find.
3. What a bucket still holds outside of its largest group is compared with the rest of
   the bucket, in tiles of bounded size.  So a bucket with a third of all rows is spread
   over many tasks, and texts that are already in one group are not compared again.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.llm.hash_filter import build_filter, may_contain
from quietwire.operators.graph import connected_components
from quietwire.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Chance to miss a pair whose similarity equals the threshold.
MISS = 1e-7
MAX_PLACES = 160
#: Texts that are signed at a time.
SLICE = 512
#: Shingles that one side of a tile aims to hold.
TILE = 400_000


def bands_for(similarity: float) -> tuple[int, int]:
    """How many bands of how many places find pairs of this similarity."""
    for size in range(8, 0, -1):
        bands = ceil(log(MISS) / log(1 - min(similarity, 0.999) ** size))
        if bands * size <= MAX_PLACES:
            return bands, size
    raise ValueError(f"no banding within {MAX_PLACES} places finds a similarity of {similarity}")


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's word shingles; a text of fewer words is one shingle."""
    found = (text or b"").translate(LOWER).split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(found))
    digest = xxhash.xxh3_64_digest
    hashes = b"".join([digest(joined[s:e]) for s, e in zip(starts[:len(found) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)])
    return np.unique(np.frombuffer(hashes, dtype=np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(hashes: np.ndarray, text: np.ndarray, texts: int, places: int) -> np.ndarray:
    """SuperMinHash signatures, one row per text; ``text`` numbers the text of every hash."""
    best = np.full((texts, places), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat, unsettled, order = best.reshape(-1), np.arange(texts), None
    for step in range(places):
        draw = _mix(hashes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bid = (draw >> np.uint64(24)) | np.uint64(step << 40)
        spot = step + ((draw & np.uint64(0xFFFFFF)).astype(np.int64) * (places - step) >> 24)
        if order is None:
            place = spot
        else:  # one more step of a random shuffle
            rows = np.arange(len(hashes))
            place = order[rows, spot].astype(np.int64)
            order[rows, spot] = order[:, step]
        np.minimum.at(flat, text * places + place, bid)
        unsettled = unsettled[best[unsettled].max(axis=1) >= np.uint64((step + 1) << 40)]
        if not len(unsettled):
            break
        going = np.zeros(texts, dtype=bool)
        going[unsettled] = True
        going = going[text]
        if order is None:
            hashes, text, spot = hashes[going], text[going], spot[going]
            order = np.tile(np.arange(places, dtype=np.uint8), (len(hashes), 1))
            order[np.arange(len(hashes)), spot] = 0
        elif going.mean() < 0.7:
            hashes, text, order = hashes[going], text[going], order[going]
    return best


def _band_keys(signed: np.ndarray, bands: int, size: int) -> np.ndarray:
    key = np.tile(np.arange(bands, dtype=np.uint64), (len(signed), 1))
    for i in range(size):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + signed[:, i:bands * size:size])
    return key.astype(np.int64)


def _name(found: np.ndarray) -> bytes | None:
    """The name of a set of shingles."""
    return blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, print, text``: the text in UTF-8, and a hash of the row's id and text."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("print"),
                       F.col(text_col).cast("binary").alias("text"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: float) -> DataFrame:
    """``id, print, n_shingles, members, bands`` per row.

    ``members`` names the set of shingles (null for a text without words), ``print`` is a
    hash of the row's id and text.
    """
    bands, size = bands_for(similarity)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = [shingles(t, words) for t in part["text"].to_pylist()]
            keys = [None] * len(sets)
            filled = [i for i, s in enumerate(sets) if len(s)]
            if filled:
                text = np.repeat(np.arange(len(filled)), [len(sets[i]) for i in filled])
                signed = signatures(np.concatenate([sets[i] for i in filled]), text, len(filled), bands * size)
                for i, k in zip(filled, _band_keys(signed, bands, size), strict=True):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["print"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_name(s) for s in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "print", "n_shingles", "members", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _texts(docs, id_col, text_col).mapInArrow(
        compute, f"id {kind}, print long, n_shingles long, members binary, bands array<long>")


def _roots(links: Iterator[tuple]) -> dict:
    """Union-find: every linked name with the smallest name of its group."""
    parent: dict = {}

    def find(name):
        parent.setdefault(name, name)
        while parent[name] != name:
            parent[name] = parent[parent[name]]
            name = parent[name]
        return name

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {name: find(name) for name in parent}


def _forest(links: Iterator[tuple]) -> pd.DataFrame:
    pairs = [(name, root) for name, root in _roots(links).items() if name != root]
    return pd.DataFrame(pairs, columns=["src", "dst"])


def group_links(links: DataFrame) -> DataFrame:
    """``members, component`` of linked sets: each task unites its links, the tasks' trees are then joined."""
    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _forest(zip(batch["src"], batch["dst"], strict=True))

    trees = materialize(links.mapInPandas(unite, "src binary, dst binary"), "near-links")
    return materialize(connected_components(trees).withColumnRenamed("node", "members"), "near-groups")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``members, shingles`` of the wanted sets, each read from one text.

    A filter of bounded size picks the texts, so the rest of the corpus is not moved.
    """
    chosen = docs.sparkSession.sparkContext.broadcast(build_filter(wanted.select(F.col("print").alias("hash"))))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            hits = may_contain(chosen.value, part["print"].to_numpy())
            sets = [shingles(t, words) for t in part["text"].filter(pa.array(hits)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["members", "shingles"])

    return (_texts(docs, id_col, text_col).select("print", "text")
            .mapInArrow(compute, "members binary, shingles array<long>").dropDuplicates(["members"]))


def _compare(percent: int):
    """Links between the stray sets of a tile and all its other sets."""
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        base, strays = tile[~tile["stray"]], tile[tile["stray"]]
        if base.empty or strays.empty:
            return _forest(())
        size = base["shingles"].map(len).to_numpy()
        codes, held = np.unique(np.concatenate(base["shingles"].to_list()), return_inverse=True)
        start = np.concatenate([[0], np.cumsum(size)[:-1]])
        names, groups = base["members"].to_numpy(), base["component"].to_numpy()
        found = []
        for name, group, own in zip(strays["members"], strays["component"], strays["shingles"], strict=True):
            marked = np.zeros(len(codes), dtype=np.int64)
            at = np.searchsorted(codes, own)
            at[at == len(codes)] = 0
            marked[at[codes[at] == own]] = 1
            shared = np.add.reduceat(marked[held], start)
            near = (100 * shared >= percent * (size + len(own) - shared)) & (groups != group)
            found += [(name, other) for other in names[near]]
        return _forest(found)
    return links


def _rest(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside buckets that one comparison per text left in several groups."""
    spread = buckets.where("members != centre").join(groups, "members", "left").select(
        "bucket", "members", "n_shingles", F.coalesce("component", "members").alias("component"))
    per_group = spread.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("size"))
    split = per_group.groupBy("bucket").agg(F.max_by("component", "size").alias("main"), F.max("size").alias("most"),
                                            F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    split = split.select("bucket", "main", F.ceil(F.col("size") / TILE).alias("tiles"),
                         F.ceil((F.col("size") - F.col("most")) / TILE).alias("stray_tiles"))
    rows = materialize(spread.join(split, "bucket"), "split-buckets")
    dealt = F.xxhash64("members")
    base = rows.select("bucket", "members", "component", F.lit(False).alias("stray"), F.pmod(dealt, "tiles").alias("tile"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("stray_tiles") - 1)).alias("stray_tile"))
    strays = rows.where("component != main").select(
        "bucket", "members", "component", F.lit(True).alias("stray"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), F.pmod(dealt, "stray_tiles").alias("stray_tile"))
    return (base.unionByName(strays).join(sets, "members").groupBy("bucket", "tile", "stray_tile")
            .applyInPandas(_compare(percent), "src binary, dst binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts that share at least ``percent`` of the shingles that either has.

    Returns one row per input row: the id column, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id that links lead to, the row's own included.

    A null or empty text, or one of white space, has no shingles and is linked with
    nothing.  Rows without an id join their group but never name it.  Repeated rows get
    equal results, and an empty table gives an empty result.
    """
    rows = materialize(sketches(docs, id_col, text_col, words, percent / 100), "sketches")
    one = F.min_by(F.struct("id", "print"), F.struct(F.col("id").isNull(), "id", "print"))
    classes = materialize(rows.where("members IS NOT NULL").groupBy("members").agg(
        one.alias("one"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
        .select("members", "one.id", "one.print", "n_shingles", "bands"), "distinct-sets")

    held = classes.select(F.explode("bands").alias("bucket"), "members", "n_shingles")
    centres = held.groupBy("bucket").agg(F.min("members").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = materialize(held.join(centres.drop("size"), "bucket"), "buckets")
    wanted = materialize(classes.join(buckets.select("members").distinct(), "members").select("print"), "candidates")
    sets = materialize(_shingle_sets(docs, wanted, id_col, text_col, words), "shingle-sets")

    pairs = buckets.where("members != centre").select("members", "centre").distinct()
    of_centre = sets.select(F.col("members").alias("centre"), F.col("shingles").alias("others"))
    shared = F.size(F.array_intersect("shingles", "others"))
    linked = 100 * shared >= percent * (F.size("shingles") + F.size("others") - shared)
    links = pairs.join(sets, "members").join(of_centre, "centre").where(linked).select(
        F.col("members").alias("src"), F.col("centre").alias("dst"))
    groups = group_links(links)
    more = _rest(buckets, groups, sets, percent)
    groups = group_links(more.unionByName(groups.where("members != component").select(
        F.col("members").alias("src"), F.col("component").alias("dst"))))

    named = materialize(classes.select("members", "id").join(groups, "members", "left").select(
        "members", "id", F.coalesce("component", "members").alias("component")), "named-sets")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    lookup = named.join(smallest, "component").select("members", "component_id")
    return rows.join(lookup, "members", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("members").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
