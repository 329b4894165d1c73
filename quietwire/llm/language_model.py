"""Score texts with a hashed maximum-entropy language model.

The softmax over words is factored through classes of classes.  A word's first class is
its spelling ending, two digits of its hash then narrow the words down, so every word has
its place, seen in training or not:
``P(word | before) = P(c1 | before) * P(c2 | c1, before) * P(c3 | c1, c2, before) * P(word | c1, c2, c3)``.

- Each choice of a class is a softmax over hashed features of the words before: the last
  word, the last two, and skips to the second and third last.  There are 4096 last classes,
  so among frequent words the features choose the word itself.
- Without features a class has its share of the training words.  The weights only learn
  how the words before change that: every task runs gradient steps over its part of the
  training texts, and each weight is averaged over the tasks that met its feature.
- Within the last class, words keep their smoothed counts.

The number of features grows with the cube root of the training words.  Word counts
cover all training texts and stay distributed.  Only words that make up a fixed least
share of all tokens are sent to the tasks, which bounds their number; the counts of rarer
words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize

CLASSES = 16  # at each of the three levels
END_CLASS = CLASSES - 1
LEAVES = CLASSES ** 3
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = np.uint64(0x5EED0FE11D0C5)  # stands for the end of a text, and for what lies before its start
#: Words with at least this share of all tokens are sent to every task: at most 4 million.
FREQUENT_SHARE = 1 / 4_000_000
#: Features per cube root of the training words: 16 MB of weights for 80 million words, 1 GB for 16 trillion.
FEATURES_PER_ROOT = 512
#: A training task gets at least so many words per feature on average, as it returns a weight for each.
WORDS_PER_FEATURE = 16
#: Texts are scored in groups of about so many bytes.
BLOCK_BYTES = 1 << 20
#: Tokens per gradient step, and scored at a time.
STEP = 1 << 14

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


class Tokens(NamedTuple):
    """Words of several texts in order, each text closed by an end."""
    word: np.ndarray    # 64-bit hash
    leaf: np.ndarray    # three classes, as the digits of one number
    text: np.ndarray    # which text
    place: np.ndarray   # position in its text


def feature_bits(tokens: int) -> int:
    """Size of the feature table as a power of two; it grows with the cube root of the training words."""
    return max(12, int(np.ceil(np.log2(FEATURES_PER_ROOT * max(1, tokens) ** (1 / 3)))))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, np.uint64(base))
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def tokenize(texts: list[str | None]) -> Tokens:
    """Words between ASCII white space, with A-Z in lower case, hashed without a Python loop."""
    raws = [(t or "").encode("utf-8").translate(LOWER) for t in texts]
    raw = np.frombuffer(b" " + b" ".join(raws) + b" ", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw].view(np.int8)))
    start, end = edge[0::2] + 1, edge[1::2] + 1
    power, inverse = _power(len(raw))
    total = np.cumsum((raw + np.uint64(1)) * power, dtype=np.uint64)
    word = (total[end - 1] - total[start - 1]) * inverse[start]
    word ^= word >> np.uint64(29)
    ending = raw[end - 1].astype(np.uint32) * np.uint32(257) + raw[np.maximum(end - 2, start)]
    kind = (ending * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(END_CLASS)
    leaf = kind.astype(np.int64) << 8 | (word * np.uint64(_BASE) >> np.uint64(56)).astype(np.int64)

    bounds = np.cumsum([len(r) + 1 for r in raws]) + 1
    last = np.searchsorted(start, bounds)  # words before each text's end
    word = np.insert(word, last, END)
    leaf = np.insert(leaf, last, END_CLASS << 8)
    length = np.diff(last, prepend=0) + 1
    text = np.repeat(np.arange(len(texts)), length)
    return Tokens(word, leaf, text, np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length))


def contexts(tokens: Tokens) -> np.ndarray:
    """Four hashes per token of the words before it in its text."""
    before = []
    for back in (1, 2, 3):
        w = np.full(len(tokens.word), END)
        w[back:] = np.where(tokens.place[back:] >= back, tokens.word[:-back], END)
        before.append(w)
    one, two, three = before
    return np.stack([one * np.uint64(0xC2B2AE3D27D4EB4F), (one ^ (two * np.uint64(31))) * np.uint64(0x165667B19E3779F9),
                     two * np.uint64(0x27D4EB2F165667C5), three * np.uint64(0x85EBCA77C2B2AE63)])


def _choices(context: np.ndarray, leaf: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: the node at which a class is chosen, the class chosen, and the features at that node."""
    for first, shift in ((0, 8), (1, 4), (1 + CLASSES, 0)):
        node = first + (leaf >> shift + 4)
        mixed = (context ^ context >> np.uint64(32)) + node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        yield node, leaf >> shift & 15, (mixed * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int64)


def _chances(weights: np.ndarray, shares: np.ndarray, node: np.ndarray, feats: np.ndarray) -> np.ndarray:
    """Probability of each class at each token's node."""
    s = np.take(shares, node, axis=0)
    for f in feats:
        s += np.take(weights, f, axis=0)
    np.clip(s, -40.0, 40.0, out=s)
    np.exp(s, out=s)
    s /= np.einsum("ij->i", s)[:, None]
    return s


def _gradient(error: np.ndarray, feats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features met, each once, and the sum of the errors where each was met."""
    n = len(error)
    key = (feats * n + np.arange(n)).ravel()
    key.sort()
    feature, rows = key // n, np.take(error, key % n, axis=0)
    start = np.flatnonzero(np.diff(feature, prepend=-1))
    length = np.diff(start, append=len(feature))
    total = np.take(rows, start, axis=0)
    several = length > 1  # most features are met once, and need no sum
    if several.any():
        length_several = length[several]
        total[several] = np.add.reduceat(rows[np.repeat(several, length)], np.cumsum(length_several) - length_several)
    return feature[start], total


def class_shares(sizes: np.ndarray) -> np.ndarray:
    """Logarithm of each class's share of its node, from the sizes of the last classes."""
    levels = [sizes.reshape(-1, CLASSES ** depth).sum(axis=1).reshape(-1, CLASSES) for depth in (2, 1, 0)]
    return np.concatenate([np.log(x / x.sum(axis=1, keepdims=True)) for x in levels]).astype(np.float32)


def _blocks(texts: pd.Series) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about BLOCK_BYTES, with the number of the first."""
    some, size, first = [], 0, 0
    for i, text in enumerate(texts):
        some.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield first, some
            some, size, first = [], 0, i + 1
    if some:
        yield first, some


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``leaf`` and ``n`` over all rows of column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []

        def merged():
            w, k, n = (np.concatenate(x) for x in zip(*found, strict=True))
            w, at, where = np.unique(w, return_index=True, return_inverse=True)
            return w, k[at], np.bincount(where.reshape(-1), weights=n).astype(np.int64)

        for batch in batches:
            for _, some in _blocks(batch["text"]):
                tokens = tokenize(some)
                w, at, n = np.unique(tokens.word, return_index=True, return_counts=True)
                found.append((w, tokens.leaf[at], n))
            if sum(len(f[0]) for f in found) > 4_000_000:
                found = [merged()]
        if found:
            w, k, n = merged()
            for lo in range(0, len(w), 100_000):
                part = slice(lo, lo + 100_000)
                yield pd.DataFrame({"word": w[part].astype(np.int64), "leaf": k[part], "n": n[part]})

    return (texts.select("text").mapInPandas(count, "word long, leaf int, n long")
            .groupBy("word").agg(F.first("leaf").alias("leaf"), F.sum("n").alias("n")))


def train_classes(texts: DataFrame, shares: np.ndarray, bits: int, rate: float = 0.2) -> np.ndarray:
    """Weights of ``2 ** bits`` features for the classes at each node."""
    names = [f"w{i}" for i in range(CLASSES)]

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros((1 << bits, CLASSES), dtype=np.float32)
        squares = np.zeros(1 << bits, dtype=np.float32)
        for batch in batches:
            for _, some in _blocks(batch["text"]):
                tokens = tokenize(some)
                context = contexts(tokens)
                for lo in range(0, len(tokens.word), STEP):
                    part = slice(lo, lo + STEP)
                    for node, kind, feats in _choices(context[:, part], tokens.leaf[part], bits):
                        error = _chances(weights, shares, node, feats)
                        error[np.arange(len(kind)), kind] -= 1.0
                        met, gradient = _gradient(error, feats)
                        size = squares[met] + np.einsum("ij,ij->i", gradient, gradient) / CLASSES
                        squares[met] = size
                        gradient *= (rate / np.sqrt(size + 1.0))[:, None]
                        weights[met] = np.take(weights, met, axis=0) - gradient
        met = np.flatnonzero(squares)
        for lo in range(0, len(met), 10_000):
            part = met[lo:lo + 10_000]
            found = pd.DataFrame(weights[part], columns=names)
            found.insert(0, "seen", squares[part])
            found.insert(0, "feature", part)
            yield found

    found = (texts.select("text").mapInPandas(descend, "feature int, seen float, " + ", ".join(f"{n} float" for n in names))
             .groupBy("feature").agg(*((F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).cast("float").alias(n) for n in names))
             .toArrow())
    weights = np.zeros((1 << bits, CLASSES), dtype=np.float32)
    weights[found["feature"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows for which ``training`` holds and score every row.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``: the log10 probability of the text
    under an add-one unigram model and under the maximum-entropy model.

    A null or empty text is an end alone.  Repeated rows are scored alike and count
    as often as they occur; without training rows every word is new.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select(F.col(text_col).alias("text"))
    counts = materialize(word_counts(texts), "word-counts")
    by_leaf = counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = sum(r["n"] for r in by_leaf), sum(r["v"] for r in by_leaf)
    sizes = np.ones(LEAVES)
    for r in by_leaf:
        sizes[r["leaf"]] += r["n"] + r["v"]
    shares = class_shares(sizes)
    bits = feature_bits(total)
    least = int(np.ceil(total * FREQUENT_SHARE))
    frequent = counts.where(F.col("n") >= least).select("word", "n").toPandas()
    order = np.argsort(frequent["word"].to_numpy().astype(np.uint64))
    shared = spark.sparkContext.broadcast((
        frequent["word"].to_numpy().astype(np.uint64)[order], frequent["n"].to_numpy()[order],
        train_classes(texts.coalesce(max(1, total // (WORDS_PER_FEATURE << bits))), shares, bits), np.log10(sizes)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, times, weights, leaf_size = shared.value
        times = np.append(times, 0)
        words = np.append(words, np.uint64(2**64 - 1))
        for batch in batches:
            for first, some in _blocks(batch["text"]):
                tokens = tokenize(some)
                context = contexts(tokens)
                chance = np.zeros(len(tokens.word))
                for lo in range(0, len(chance), STEP):
                    part = slice(lo, lo + STEP)
                    for node, kind, feats in _choices(context[:, part], tokens.leaf[part], bits):
                        chance[part] += np.log10(_chances(weights, shares, node, feats)[np.arange(len(kind)), kind])
                at = np.searchsorted(words, tokens.word)
                count = np.where(words[at] == tokens.word, times[at], 0)
                rare = np.flatnonzero(count == 0)
                cuts = np.searchsorted(tokens.text[rare], np.arange(1, len(some)))
                per_text = lambda x, t=tokens.text, n=len(some): np.bincount(t, weights=x, minlength=n)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[first:first + len(some)].to_numpy(),
                    "n_tokens": np.bincount(tokens.text, minlength=len(some)),
                    "known": per_text(count > 0).astype(np.int64),
                    "words": per_text(np.log10(count + 1.0)),
                    "classes": per_text(chance - leaf_size[tokens.leaf]),
                    "rare": np.split(tokens.word[rare].astype(np.int64), cuts)})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        score, f"id {kind}, n_tokens long, known long, words double, classes double, rare array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Rare words: those never seen in training find no count and add log10(0 + 1) = 0.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_words")))
    words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (words + F.col("classes")).alias("score"))
