"""Masking forbidden terms: the ordered fold M.

M applies the active terms one at a time, in ascending order of their UTF-8
bytes, each to the previous result.  Every non-overlapping occurrence of a
term, found left to right, becomes as many asterisks as the term has UTF-16
code units.  Terms are literal; ASCII letters match either case and every
other character matches only itself.  An empty term changes nothing and a
null text stays null.  Because each term sees the previous term's output,
one big alternation would give different answers, and a term containing
``*`` can match an earlier mask.

For a few terms the fold runs inside the JVM as ``aggregate`` over an array of
prepared terms (pattern and mask computed once per term, not per row).  A cheap
pre-filter drops, per row, every term that does not occur in the row's
ASCII-folded text: masking only ever introduces asterisks, so a term
without ``*`` that is absent from the original text can never match later.

That filter looks for every term in every text.  Longer lists go through
:class:`TermIndex`, which finds the terms of a text in one pass, however many
there are, and folds only those.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietwire.functions import (
    ascii_lower,
    count_char,
    java_literal_pattern,
    literal_pattern_col,
    mask_of,
    utf16_length,
)
from quietwire.functions.text import ASCII_LOWER, ASCII_UPPER
from quietwire.operators.ordered import is_on
from quietwire.session import materialize

ACTIVE_FLAG = "yes"
# Upper bound on the active term list that is inlined into the plan, where every
# text is searched once per term.  Longer lists are matched in one pass.
DEFAULT_MAX_TERMS = 20
DEFAULT_MAX_TERM_BYTES = 16 * 1024 * 1024

_FOLD = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def byte_order(terms: Sequence[str]) -> list[str]:
    """Distinct terms in ascending order of their UTF-8 bytes (the masking order)."""
    return sorted(set(terms), key=lambda t: t.encode("utf-8"))


def utf16_units(term: str) -> int:
    return len(term.encode("utf-16-le")) // 2


class TermListTooLarge(ValueError):
    """The term list exceeds what may be inlined into a plan."""


def ranked_terms(snapshot: DataFrame, partitions: int | None = None) -> DataFrame:
    """``term, position, mask_length`` of each term whose flag is exactly ``yes``.

    ``position`` is the 1-based rank in masking order.  Terms are range-partitioned in
    that order and numbered inside each partition; a table with one row per partition
    supplies each partition's offset.
    """
    spark = snapshot.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    act = snapshot.where(F.col("value") == ACTIVE_FLAG).select(F.col("key").alias("term"))
    ranged = materialize(act.repartitionByRange(n, "term").withColumn("__p", F.spark_partition_id()))
    local = ranged.withColumn("__r", F.row_number().over(Window.partitionBy("__p").orderBy("term")))
    sizes = ranged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a small table, broadcast by construction.
    offsets = sizes.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), on="__p")
            .select("term", (F.col("__r") + F.col("__off")).cast("int").alias("position"),
                    utf16_length(F.col("term")).alias("mask_length")))


def collect_terms(active: DataFrame, max_terms: int = DEFAULT_MAX_TERMS,
                  max_bytes: int = DEFAULT_MAX_TERM_BYTES) -> list[str]:
    """The active terms as a checked, bounded Python list (in masking order).

    Raises :class:`TermListTooLarge` beyond the limits; callers then use
    :func:`mask_with_term_table`, which has no size limit.
    """
    rows = active.select("term").limit(max_terms + 1).collect()
    terms = [r["term"] for r in rows]
    size = sum(len(t.encode("utf-8")) for t in terms)
    if len(terms) > max_terms or size > max_bytes:
        raise TermListTooLarge(
            f"active term list too large to inline ({len(terms)} terms, {size} bytes); "
            f"limits are {max_terms} terms and {max_bytes} bytes")
    return byte_order(terms)


@dataclass(frozen=True)
class PreparedTerm:
    term: str
    folded: str
    pattern: str
    mask: str
    has_star: bool
    position: int


def prepare(terms: Sequence[str]) -> list[PreparedTerm]:
    """Pattern and mask for each non-empty term, in masking order.

    ``position`` is the term's 1-based rank among all terms, the empty one
    included, as listed by :func:`ranked_terms`.
    """
    return [PreparedTerm(t, t.translate(_FOLD), java_literal_pattern(t), "*" * utf16_units(t), "*" in t, i + 1)
            for i, t in enumerate(byte_order(terms)) if t != ""]


def term_array(prepared: Sequence[PreparedTerm]) -> Column:
    """The terms as one constant array (a JSON literal: far cheaper to plan than a literal per field)."""
    rows = [{"t": p.term, "f": p.folded, "p": p.pattern, "m": p.mask, "s": p.has_star, "i": p.position} for p in prepared]
    return F.from_json(F.lit(json.dumps(rows)),
                       "array<struct<t: string, f: string, p: string, m: string, s: boolean, i: int>>")


def mask_in_force(text: Column, seq: Column, switches: dict[str, list[int]]) -> Column:
    """M(text) with the terms in force just before ``seq``, for terms whose flag switched at the given seqs."""
    prepared = prepare(list(switches))
    if not prepared:
        return text
    rows = [{"f": p.folded, "p": p.pattern, "m": p.mask, "s": p.has_star, "w": switches[p.term]} for p in prepared]
    terms = F.from_json(F.lit(json.dumps(rows)), "array<struct<f: string, p: string, m: string, s: boolean, w: array<bigint>>>")
    return _fold(text, F.filter(candidates(text, terms), lambda t: is_on(t["w"], seq)))


def candidates(text: Column, terms: Column) -> Column:
    """The terms that can change ``text``: present in it (ASCII-folded) or containing ``*``.

    ``terms`` is an array of structs with the folded term in ``f`` and a
    has-asterisk flag in ``s``.  The folded text is computed once per row
    and bound to a lambda variable, not once per term.
    """
    return F.transform(
        F.array(ascii_lower(text)),
        lambda folded: F.filter(terms, lambda t: t["s"] | F.contains(folded, t["f"])))[0]


def _fold(text: Column, chosen: Column) -> Column:
    return F.aggregate(chosen, text, lambda acc, t: F.regexp_replace(acc, t["p"], t["m"]))


def mask_column(text: Column, terms: Sequence[str]) -> Column:
    """M(text) for a fixed list of terms (inlined into the plan as literals)."""
    prepared = prepare(terms)
    if not prepared:
        return text
    return _fold(text, candidates(text, term_array(prepared)))


def prepared_from_column(terms: Column) -> Column:
    """Prepare an array column of terms (already in masking order) for :func:`mask_with`."""
    kept = F.filter(terms, lambda t: t != F.lit(""))
    return F.transform(kept, lambda t: F.struct(
        ascii_lower(t).alias("f"), literal_pattern_col(t).alias("p"), mask_of(t).alias("m"),
        F.contains(t, F.lit("*")).alias("s"), F.lit(0).alias("i")))


def mask_with(text: Column, terms: Column) -> Column:
    """M(text) for per-row term arrays, such as the terms in force at a message's arrival."""
    return _fold(text, candidates(text, prepared_from_column(terms)))


def mask_messages(messages: DataFrame, terms: Sequence[str], text_col: str = "text") -> DataFrame:
    return messages.withColumn(text_col, mask_column(F.col(text_col), terms))


_STEPS_TYPE = "array<struct<i:int,stars:int>>"


def _steps_fold(text: Column, chosen: Column) -> Column:
    start = F.struct(text.alias("t"), F.array().cast(_STEPS_TYPE).alias("h"))

    def step(acc, t):
        after = F.regexp_replace(acc["t"], t["p"], t["m"])
        hit = F.struct(t["i"].cast("int").alias("i"),
                       (count_char(after, "*") - count_char(acc["t"], "*")).alias("stars"))
        changed = after != acc["t"]
        return F.struct(after.alias("t"),
                        F.when(changed, F.array_append(acc["h"], hit)).otherwise(acc["h"]).alias("h"))

    return F.aggregate(chosen, start, step)["h"]


def term_steps(text: Column, terms: Sequence[str]) -> Column:
    """Per row, the fold's steps that changed the text: ``array<struct<i, stars>>``.

    ``i`` is the term's 1-based position; ``stars`` the asterisks it added.
    """
    prepared = prepare(terms)
    if not prepared:
        return F.array().cast(_STEPS_TYPE)
    return _steps_fold(text, candidates(text, term_array(prepared)))


def term_steps_with(text: Column, ranked: Column) -> Column:
    """:func:`term_steps` for per-row arrays of ``struct<term, position>`` in masking order."""
    prepared = F.transform(F.filter(ranked, lambda r: r["term"] != F.lit("")), lambda r: F.struct(
        ascii_lower(r["term"]).alias("f"), literal_pattern_col(r["term"]).alias("p"), mask_of(r["term"]).alias("m"),
        F.contains(r["term"], F.lit("*")).alias("s"), r["position"].alias("i")))
    return _steps_fold(text, candidates(text, prepared))


# ------------------------------------------------ term tables too large to inline

DEFAULT_GRAM = 4
#: Characters of all terms that one automaton may hold: about 100 MB in each Python worker.
MAX_AUTOMATON_CHARS = 2_000_000
#: Characters of texts that are masked together.
GROUP_CHARS = 1 << 20
_STAR = ord("*")


def _pieces(folded: Column) -> Column:
    return F.filter(F.split(folded, r"\*"), lambda p: p != F.lit(""))


def _longest_piece(folded: Column) -> Column:
    """The longest run of non-asterisk characters of a folded term ('' if none)."""
    return F.aggregate(_pieces(folded), F.lit(""), lambda best, p: F.when(F.length(p) > F.length(best), p).otherwise(best))


def _folded_terms(terms: DataFrame) -> DataFrame:
    return (terms.select(F.col("term")).where(F.col("term").isNotNull() & (F.col("term") != "")).distinct()
            .withColumn("folded", ascii_lower(F.col("term"))))


_STARS = re.compile(r"\*+")


class _Listed(NamedTuple):
    """An automaton of words, and the terms that each word stands for."""

    automaton: object
    words: list[str]
    terms: list[list[tuple]]
    gap: str  # a character of no term


def _lower(text: str) -> str:
    return text.encode().lower().decode()  # bytes have case for ASCII letters only


def _find(listed: _Listed, folded: str) -> list[tuple]:
    """The terms whose pieces all occur in a folded text, in masking order."""
    found = {held[0]: held for _, word in listed.automaton.iter(folded) for held in listed.terms[word]}
    return [found[i] for i in sorted(found) if not found[i][3] or all(p in folded for p in found[i][3])]


def _mask(text: str, folded: str, found: list[tuple]) -> tuple[str, list[list[int]]]:
    """The fold over ``found``: the masked text, and position and new asterisks of each step that changed it."""
    steps = []
    if all(len(held[1]) == len(held[2]) for held in found):
        masked = folded
        for position, word, mask, *_ in found:
            times = masked.count(word)
            if times:
                masked = masked.replace(word, mask)
                steps.append([position, times * (len(mask) - word.count("*"))])
        if text == folded or not steps:
            return masked if steps else text, steps
        # Both texts have the same length: what is not masked keeps its case.
        kept, at = [], 0
        for stars in _STARS.finditer(masked):
            kept += text[at:stars.start()], stars.group()
            at = stars.end()
        return "".join(kept) + text[at:], steps
    # A character outside the BMP becomes two asterisks, so places move.
    for position, word, mask, *_ in found:
        between = folded.split(word)
        if len(between) > 1:
            kept, at = [], 0
            for part in between:
                kept.append(text[at:at + len(part)])
                at += len(part) + len(word)
            text, folded = mask.join(kept), mask.join(between)
            steps.append([position, (len(between) - 1) * (len(mask) - word.count("*"))])
    return text, steps


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive texts with about GROUP_CHARS characters."""
    first = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= GROUP_CHARS or i == len(texts):
            yield first, i
            first, size = i, 0


def _mask_many(listed: _Listed, texts: list[str], seqs: np.ndarray | None = None) -> list[str]:
    """M of each text; with ``seqs``, by the terms in force just before each.

    The texts are joined, and each term is applied to all of them at once.  Masks are as long as
    what they cover, so a term can only match where the automaton has seen it.  Texts with a
    term for which that does not hold are masked one by one.
    """
    joined = listed.gap.join(texts)
    folded = _lower(joined)
    hits = np.fromiter(chain.from_iterable(listed.automaton.iter(folded)), dtype=np.int64).reshape(-1, 2)
    if not len(hits):
        return texts
    hits = hits[np.argsort(hits[:, 1], kind="stable")]
    cuts = np.flatnonzero(np.diff(hits[:, 1], prepend=-1))
    ends = dict(zip(hits[cuts, 1].tolist(), np.split(hits[:, 0], cuts[1:]), strict=True))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    shown = np.frombuffer(folded.encode("utf-32-le"), dtype="<u4").copy()
    alone: set[int] = set()
    for held, word in sorted(((held, word) for word in ends for held in listed.terms[word]), key=lambda h: h[0][0]):
        _, letters, mask, _, _, switches = held
        at = ends[word]
        if seqs is not None:
            at = at[np.searchsorted(switches, seqs[np.searchsorted(starts, at, side="right") - 1]) % 2 == 1]
        if len(letters) != len(mask):
            alone.update((np.searchsorted(starts, at, side="right") - 1).tolist())
            continue
        at = at - (letters.index(listed.words[word]) + len(listed.words[word]) - 1)
        at = at[(at >= 0) & (at + len(letters) <= len(shown))]
        for i, letter in enumerate(letters):
            at = at[shown[at + i] == ord(letter)]
        if len(at) and np.diff(at).min(initial=len(letters)) < len(letters):  # the term overlaps itself
            free, apart = 0, []
            for start in at.tolist():
                if start >= free:
                    apart.append(start)
                    free = start + len(letters)
            at = np.array(apart)
        for i in range(len(letters)):
            shown[at + i] = _STAR
    kept = np.where(shown == _STAR, _STAR, np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")).astype("<u4")
    masked = kept.tobytes().decode("utf-32-le")
    result = [masked[a:b - 1] for a, b in pairwise(starts.tolist())]
    for i in alone:
        found = _find(listed, _lower(texts[i]))
        in_force = found if seqs is None else [held for held in found if bisect_left(held[5], seqs[i]) % 2]
        result[i] = _mask(texts[i], _lower(texts[i]), in_force)[0]
    return result


class TermIndex:
    """Terms that one pass over a text finds, whatever their number.

    All terms form one Aho-Corasick automaton, which is broadcast.  A term is found by its
    longest piece between asterisks; its other pieces are then looked up.  Terms of
    asterisks only have no piece and are left out: they change no text.

    ``notes`` keeps a value with each term for :meth:`masked_at` and :meth:`changed_by`.
    """

    def __init__(self, spark: SparkSession, terms: Sequence[str], notes: Mapping[str, object] | None = None):
        from ahocorasick import Automaton

        words: dict[str, list] = {}
        for p in prepare(terms):
            pieces = [piece for piece in p.folded.split("*") if piece]
            if pieces:
                longest = max(pieces, key=len)
                words.setdefault(longest, []).append((
                    p.position, p.folded, p.mask, [piece for piece in pieces if piece != longest], p.term, notes and notes[p.term]))
        automaton = Automaton()
        for i, word in enumerate(words):
            automaton.add_word(word, i)
        automaton.make_automaton()
        used = set("".join(terms))
        gap = next(c for c in map(chr, range(0xD800)) if c not in used and c != "*" and not c.isalpha())
        self._shared = spark.sparkContext.broadcast(_Listed(automaton, list(words), list(words.values()), gap) if words else None)

    def _per_text(self, result: Callable, returns: str, otherwise: Callable = lambda text: text) -> Callable[..., Column]:
        """A column function of ``result(text, folded text, terms found, further values)``."""
        shared = self._shared

        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            listed = shared.value

            def one(text, *more):
                if not text or not listed:
                    return otherwise(text)
                folded = _lower(text)
                found = _find(listed, folded)
                return result(text, folded, found, *more) if found else otherwise(text)

            for batch in batches:  # one series, or a tuple of several
                columns = batch if isinstance(batch, tuple) else (batch,)
                yield pd.Series(list(map(one, *(c.tolist() for c in columns))), index=columns[0].index, dtype=object)

        # Marked so that the optimizer calls it once per row.
        return F.pandas_udf(search, returns).asNondeterministic()

    def _masked(self, *columns: Column) -> Column:
        """:func:`_mask_many` of a column of texts and, if given, one of seqs."""
        shared = self._shared

        def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            listed = shared.value
            for batch in batches:
                texts, seqs = batch if isinstance(batch, tuple) else (batch, None)
                if listed:
                    missing, plain = texts.isna(), texts.fillna("").tolist()
                    masked = [t for a, b in _groups(plain) for t in _mask_many(
                        listed, plain[a:b], None if seqs is None else seqs.to_numpy()[a:b])]
                    texts = pd.Series(masked, index=texts.index, dtype=object).mask(missing, None)
                yield texts

        return F.pandas_udf(mask, "string").asNondeterministic()(*columns)

    def terms_in(self, text: Column) -> Column:
        """The terms that may occur in each text."""
        return self._per_text(lambda text, folded, found: [held[4] for held in found], "array<string>", lambda text: [])(text)

    def masked(self, text: Column) -> Column:
        """M(text) with all terms."""
        return self._masked(text)

    def steps(self, text: Column) -> Column:
        """The fold's steps that changed each text, as :func:`term_steps` gives them."""
        pairs = self._per_text(lambda text, folded, found: _mask(text, folded, found)[1], "array<array<int>>", lambda text: [])(text)
        return F.transform(pairs, lambda p: F.struct(p[0].alias("i"), p[1].alias("stars")))

    def masked_at(self, text: Column, seq: Column) -> Column:
        """M(text) with the terms in force just before ``seq``; notes are the seqs at which each term switched."""
        return self._masked(text, seq)

    def changed_by(self, text: Column) -> Column:
        """The terms noted as false that, each added alone to those noted as true, would mask the text differently."""
        def differing(text: str, folded: str, found: list[tuple]) -> list[str]:
            if all(held[5] for held in found):
                return []
            now = _mask(text, folded, [held for held in found if held[5]])[0]
            return [new[4] for new in found if not new[5]
                    and _mask(text, folded, [held for held in found if held[5] or held is new])[0] != now]

        return self._per_text(differing, "array<string>", lambda text: [])(text)


def term_index(terms: DataFrame, max_chars: int | None = None, note: str | None = None) -> TermIndex | None:
    """The index of a table's terms, or None if they have more than ``max_chars`` characters.

    ``note`` names a column whose values are kept with the terms.
    """
    table = terms.select("term", *([note] if note else [])).where(F.col("term").isNotNull()).distinct()
    limit = MAX_AUTOMATON_CHARS if max_chars is None else max_chars
    if (table.agg(F.sum(F.length("term"))).first()[0] or 0) > limit:
        return None
    rows = table.collect()
    return TermIndex(terms.sparkSession, [r["term"] for r in rows], {r["term"]: r[note] for r in rows} if note else None)


def _asterisks(terms: DataFrame) -> list[str]:
    """The terms that consist of asterisks only: one per length, so always a short list."""
    return byte_order([r["term"] for r in terms.select("term").where(F.col("term").rlike(r"^\*+$")).distinct().collect()])


def term_candidates(messages: DataFrame, terms: DataFrame, id_col: str = "seq", text_col: str = "text",
                    gram: int = DEFAULT_GRAM, max_chars: int | None = None) -> tuple[DataFrame, list[str]]:
    """Candidate terms per message for a term table of any size.

    Returns ``(pairs, stars)``: ``pairs`` holds ``id_col, term`` for every term whose
    pieces between asterisks all occur in the message's folded text; ``stars`` lists the
    terms of asterisks only, which may match what other terms have masked.  Masking only
    adds asterisks, so no other term can match.

    Up to ``max_chars`` characters of terms are found by a :class:`TermIndex`.  Beyond
    that a join finds them: the first ``gram`` characters of each term's longest piece
    (all of a shorter one) are matched against the windows of that length in every text,
    and each match is confirmed on all pieces.
    """
    stars = _asterisks(terms)
    index = term_index(terms, max_chars)
    if index is not None:
        return messages.select(id_col, F.explode(index.terms_in(F.col(text_col))).alias("term")), stars
    t = materialize(_folded_terms(terms).withColumn("piece", _longest_piece(F.col("folded"))).where("piece != ''")
                    .select("term", "folded", F.substring("piece", 1, gram).alias("sig")))
    texts = messages.select(id_col, ascii_lower(F.col(text_col)).alias("__folded"))
    sizes = [r[0] for r in t.select(F.length("sig")).distinct().collect()]

    def windows(n: int) -> Column:
        starts = F.when(F.length("__folded") >= n, F.sequence(F.lit(1), F.length("__folded") - n + 1))
        return F.coalesce(F.transform(starts, lambda i: F.substring(F.col("__folded"), i, n)), F.array().cast("array<string>"))

    grams = texts.select(id_col, F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *map(windows, sizes)))).alias("sig"))
    pairs = (grams.join(t, on="sig").select(id_col, "term", "folded")
             .join(texts, on=id_col)
             .where(F.forall(_pieces(F.col("folded")), lambda p: F.contains(F.col("__folded"), p)))
             .select(id_col, "term"))
    return pairs, stars


def mask_with_term_table(messages: DataFrame, terms: DataFrame, id_col: str = "seq", text_col: str = "text",
                         gram: int = DEFAULT_GRAM, max_chars: int | None = None) -> DataFrame:
    """M(text) for every message, with a term table of any size.

    While a :class:`TermIndex` can hold the terms, messages stay where they are.  Beyond
    that :func:`term_candidates` finds each message's terms by a join, and the message
    folds its own sorted list.
    """
    index = term_index(terms, max_chars)
    if index is not None:
        return messages.withColumn(text_col, index.masked(F.col(text_col)))
    pairs, stars = term_candidates(messages, terms, id_col, text_col, gram, max_chars)
    found = messages.join(pairs.groupBy(id_col).agg(F.collect_list("term").alias("__found")), on=id_col, how="left")
    every = F.array_sort(F.concat(F.array(*map(F.lit, stars)).cast("array<string>"),
                                  F.coalesce(F.col("__found"), F.array().cast("array<string>"))))
    return found.withColumn(text_col, mask_with(F.col(text_col), every)).drop("__found")
