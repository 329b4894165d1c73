"""Remove long byte strings that already occur in an earlier document.

Every string of ``length`` bytes contains a short piece with the smallest hash among
its pieces, its *anchor*.  Equal strings have equal anchors, so:

1. The distinct anchors of each text are exchanged as compressed hashes to learn
   which occur in several texts.
2. Around each of those, the bytes that strings with this anchor can cover are sent
   to the task that owns the anchor.  Most text is never moved.
3. A task joins these extracts to a shard, sorts its suffixes by induced sorting and
   compares neighbours through permuted common prefixes.  Suffixes that share
   ``length`` bytes form a group, and all but those of its earliest document repeat.

Copies of an extract enter the suffix array once, for their earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.llm.exact_dedup import HASH_BITS, repeated_hashes
from quietwire.llm.hash_filter import build_filter, may_contain
from quietwire.llm.suffix_array import repeats_previous, suffix_array
from quietwire.session import materialize

#: Pieces that compete for the anchor of a string.
CHOICES = 32
#: Texts are searched, and extracts sorted, in groups of about so many bytes; a task needs some 200 times as much memory.
BLOCK_BYTES = 1 << 19
SHARD_BYTES = 1 << 20
NO_ID = 2**63 - 1
#: Id, print and start of an extract.
PLACE_BYTES = 24
_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64(2**64 - 1)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return [p[:n] for p in _powers]


def _blocks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, about BLOCK_BYTES at a time, with the number of the first."""
    some, size, first = [], 0, 0
    for i, text in enumerate(texts):
        some.append((text or "").encode("utf-8"))
        size += len(some[-1])
        if size >= BLOCK_BYTES:
            yield first, some
            some, size, first = [], 0, i + 1
    if some:
        yield first, some


def _slide(values: np.ndarray, best) -> np.ndarray:
    """``best`` over CHOICES consecutive values, starting at each place."""
    width = 1
    while width < CHOICES:
        values = best(values[:-width], values[width:])
        width *= 2
    return values


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings: hash, text number and place in the joined texts."""
    size = length - CHOICES + 1
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    if len(raw) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    power, inverse = _power(len(raw))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * power, out=total[1:])
    piece = (total[size:] - total[:-size]) * inverse[:len(raw) - size + 1]
    piece = (piece ^ (piece >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - HASH_BITS)
    for b in bounds[1:-1]:  # pieces do not cross texts
        piece[max(0, b - size + 1):b] = _NONE
    # A piece is an anchor if it is the smallest of some window that holds it.
    least = _slide(piece, np.minimum)
    edge = np.zeros(CHOICES - 1, dtype=np.uint64)
    at = np.flatnonzero((_slide(np.concatenate([edge, least, edge]), np.maximum) == piece) & (piece != _NONE))
    # In runs of one repeated byte every piece ties: one per window is enough, and the last.
    tied = np.zeros(len(at), dtype=bool)
    tied[1:-1] = (piece[at[1:-1]] == piece[at[:-2]]) & (piece[at[1:-1]] == piece[at[2:]]) & (at[2:] - at[:-2] == 2)
    at = at[~tied | (at % (CHOICES // 2) == 0)]
    return piece[at], np.searchsorted(bounds, at, side="right") - 1, at


def _own_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, some in _blocks(batch["text"]):
                piece, text, _ = anchors(some, length)
                order = np.lexsort((text, piece))
                piece, text = piece[order], text[order]
                new = np.ones(len(piece), dtype=bool)
                new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
                yield piece[new].astype(np.int64)
    return find


def _extracts(shared, length: int):
    """The bytes around each repeated anchor that strings with this anchor can cover."""
    reach = CHOICES - 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, prints = batch["id"].to_numpy(), batch["print"].to_numpy()
            for first, some in _blocks(batch["text"]):
                piece, text, at = anchors(some, length)
                hit = may_contain(shared.value, piece)
                piece, text, at = piece[hit], text[hit], at[hit]
                bounds = np.cumsum([0, *map(len, some)])
                start = np.maximum(at - reach, bounds[text])
                end = np.minimum(at + length, bounds[text + 1])
                joined = b"".join(some)
                code, extracts = pd.factorize(np.array([joined[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], dtype=object))
                # Equal extracts of these texts travel once, with all their places.
                order = np.lexsort((code, piece))
                code, piece = code[order], piece[order]
                places = np.stack([ids[first + text], prints[first + text], start - bounds[text]], axis=1)[order].astype(np.int64).tobytes()
                new = np.flatnonzero((np.diff(code, prepend=-1) != 0) | (piece != np.roll(piece, 1)))
                cuts = (np.append(new, len(code)) * PLACE_BYTES).tolist()
                yield pd.DataFrame({"anchor": piece[new].astype(np.int64), "bytes": extracts[code[new]],
                                    "places": [places[a:b] for a, b in pairwise(cuts)]})
    return cut


def _with_places(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per place of an extract: ``anchor, bytes, id, print, start``."""
    times = rows["places"].str.len().to_numpy() // PLACE_BYTES
    places = np.frombuffer(b"".join(rows["places"]), dtype=np.int64).reshape(-1, 3)
    return pd.DataFrame({"anchor": np.repeat(rows["anchor"].to_numpy(), times), "bytes": np.repeat(rows["bytes"].to_numpy(), times),
                         "id": places[:, 0], "print": places[:, 1], "start": places[:, 2]})


def _repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Per extract that repeats an earlier document: the bytes it repeats.

    Where all extracts of an anchor are the same, as within copies, nothing needs sorting.
    """
    rows = _with_places(rows)
    code, _ = pd.factorize(rows["bytes"])
    ids = rows["id"].to_numpy()
    starts = np.flatnonzero(np.diff(rows["anchor"].to_numpy(), prepend=rows["anchor"].iloc[0] - 1))
    sizes = np.diff(np.append(starts, len(rows)))
    alike = np.repeat(np.minimum.reduceat(code, starts) == np.maximum.reduceat(code, starts), sizes)
    width = rows["bytes"].str.len().to_numpy()
    copy = rows[alike & (ids > np.repeat(np.minimum.reduceat(ids, starts), sizes)) & (width >= length)]
    copies = pd.DataFrame({"id": copy["id"], "print": copy["print"], "from": copy["start"],
                           "to": copy["start"] + copy["bytes"].str.len().astype("int64")})
    return copies if alike.all() else pd.concat([copies, _sorted_repeats(rows[~alike], length)])


def _sorted_repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The same through a suffix array of the extracts."""
    code, extracts = pd.factorize(rows["bytes"])
    ids = rows["id"].to_numpy()
    earliest = np.full(len(extracts), NO_ID)
    np.minimum.at(earliest, code, ids)
    sizes = np.array([len(e) for e in extracts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    s = np.frombuffer(b"\0".join(extracts) + b"\0\0", dtype=np.uint8).astype(np.int64) + 2
    s[starts + sizes] = 1  # parts extracts
    s[-1] = 0
    sa = suffix_array(s, length)
    same = repeats_previous(s, sa, length)

    # The places where a whole string starts, in suffix order, grouped by their first `length` bytes.
    owner = np.repeat(np.arange(len(extracts)), sizes + 1)
    sa = sa[sa < len(owner)]
    whole = sa - starts[owner[sa]] + length <= sizes[owner[sa]]
    group = np.cumsum(~same[sa])[whole]
    place = sa[whole]
    first = np.full(int(group.max(initial=0)) + 1, NO_ID)
    np.minimum.at(first, group, earliest[owner[place]])
    source = np.full((len(extracts), CHOICES * 2), NO_ID)  # earliest document per extract and place in it
    source[owner[place], place - starts[owner[place]]] = first[group]

    hit = source[code] < ids[:, None]
    some = hit.any(axis=1)
    begin = hit[some].argmax(axis=1)
    last = hit.shape[1] - 1 - hit[some][:, ::-1].argmax(axis=1)
    at = rows["start"].to_numpy()[some]
    # Strings with one anchor overlap, so together they cover one stretch.
    return pd.DataFrame({"id": ids[some], "print": rows["print"].to_numpy()[some], "from": at + begin, "to": at + last + length})


def _shards(length: int):
    """Cut the anchors of a task, which arrive in order, into shards."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) * (length + CHOICES)
            if size < SHARD_BYTES or held[0]["anchor"].iloc[0] == batch["anchor"].iloc[-1]:
                continue
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))  # the last anchor may go on
            if cut:
                yield _repeats(rows.iloc[:cut], length)
            held = [rows.iloc[cut:].reset_index(drop=True)]
            size = len(held[0]) * (length + CHOICES)
        rest = pd.concat(held, ignore_index=True) if held else ()
        if len(rest):
            yield _repeats(rest, length)
    return find


def _cut_out(text: str | None, spans) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs and what is left."""
    raw = (text or "").encode("utf-8")
    kept, end, removed, runs = [], 0, 0, 0
    for a, b in sorted((int(s["from"]), int(s["to"])) for s in spans):
        if a > end or not runs:
            kept.append(raw[end:a])
            runs += 1
            removed += b - a
        elif b > end:
            removed += b - end
        end = max(end, b)
    return len(raw), removed, runs, b"".join(kept) + raw[end:]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (separate removed stretches) and ``kept``, the bytes left (binary: a cut may
    split a character).  Matches never cross documents and are judged on the input.

    A null or empty text has no bytes.  Rows without an id come after all others:
    they lose what rows with an id hold, nothing to each other.  The same holds for
    rows that repeat an id.  An empty table gives an empty result.
    """
    if length < CHOICES + 8:
        raise ValueError(f"length must be at least {CHOICES + 8}")
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    repeated = materialize(repeated_hashes(base.select("text"), _own_anchors(length)), "repeated-anchors")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(build_filter(repeated))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (base.mapInPandas(_extracts(shared, length), "anchor long, bytes binary, places binary")
             .repartition(parts, "anchor").sortWithinPartitions("anchor")
             .mapInPandas(_shards(length), "id long, print long, from long, to long"))
    spans = materialize(found.groupBy("id", "print").agg(F.collect_set(F.struct("from", "to")).alias("spans")),
                        "repeated-strings")

    # Only texts that may have lost something meet their spans; the others are finished where they are.
    key = F.xxhash64("id", "print")
    touched = spark.sparkContext.broadcast(build_filter(spans.select(key.alias("hash"))))

    @F.pandas_udf("boolean")
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(may_contain(touched.value, keys.to_numpy()))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut_out(t, s if s is not None else ()) for t, s in zip(texts, lists, strict=True)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    marked = base.withColumn("changed", may_change(key))
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    whole = marked.where(~F.col("changed")).select(
        "id", F.octet_length(raw).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), raw.alias("kept"))
    rest = marked.where("changed").join(spans, ["id", "print"], "left").select("id", cut("text", "spans").alias("r"))
    return whole.unionByName(rest.select("id", "r.*")).withColumn(
        "id", F.when(F.col("id") != NO_ID, F.col("id"))).withColumnRenamed("id", id_col)
