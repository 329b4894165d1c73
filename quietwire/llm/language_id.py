"""Language identification learned from labelled texts.

Texts become hashed character two- and three-grams with TF-IDF weights of unit
length.  A multinomial logistic regression is trained on them with
follow-the-regularised-leader (FTRL-Proximal), whose elastic-net penalty leaves
most weights at exactly zero.  A temperature fitted on other labelled texts then
turns its scores into calibrated probabilities.

Document frequencies come from every training text.  The weights are learned from
a sample of about ``train_docs`` distinct texts, spread over shards that train side by
side and are averaged; the temperature from about ``calibration_docs``.  Rare languages
add up to about ``LEAST_DOCS`` texts each to either, so that every language is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
SHARDS = 8
#: About so many texts of a language are drawn at least, if it has them.
LEAST_DOCS = 100
#: Characters that are hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK = 1 << 20
TEMPERATURES = np.exp(np.linspace(np.log(0.02), np.log(5.0), 60))


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    idf: np.ndarray          # per bucket
    weights: np.ndarray      # bucket x language; the last row is the bias
    temperature: float


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed two- and three-gram of the lower-cased text occurs."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    codes = np.frombuffer(f"  {text or ''} ".lower().encode("utf-32-le", "replace"), dtype="<u4")
    for lo in range(0, len(codes) - 2, BLOCK):
        c = codes[lo:lo + BLOCK + 2]
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F) + np.uint32(0x165667B1)
        for grams in (two[1:], three):
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            total += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return total


def _vector(text: str | None, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(gram_counts(text)) * idf
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each gram occurs, and the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[:-1] += gram_counts(text) > 0
                docs += 1
        seen[-1] = docs
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "n": seen})

    found = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in found.collect():  # one row per bucket
        total[row["bucket"]] = row["n"]
    return total[:-1], int(total[-1])


def _ftrl(texts: list[str], labels: np.ndarray, idf: np.ndarray, classes: int, epochs: int,
          alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights after ``epochs`` passes; the last row is the bias."""
    z = np.zeros((BUCKETS + 1, classes))
    n = np.zeros_like(z)

    def weights(rows):
        zr = z[rows]
        return np.where(np.abs(zr) <= l1, 0.0,
                        -(zr - np.sign(zr) * l1) / ((beta + np.sqrt(n[rows])) / alpha + l2))

    for _ in range(epochs):
        for text, label in zip(texts, labels, strict=True):
            x = np.append(_vector(text, idf), 1.0)
            rows = np.flatnonzero(x)
            w = weights(rows)
            error = _softmax(x[rows] @ w)
            error[label] -= 1.0
            g = np.outer(x[rows], error)
            more = n[rows] + g * g
            z[rows] += g - (np.sqrt(more) - np.sqrt(n[rows])) / alpha * w
            n[rows] = more
    return weights(slice(None))


def draw_texts(labelled: DataFrame, sizes: dict[str, int], train_docs: int, calibration_docs: int) -> DataFrame:
    """Distinct texts to learn from: ``text``, ``lang``, ``draw`` and ``calibrates``; ``sizes`` are distinct texts a language."""
    spread, total = 1 << 30, sum(sizes.values())
    bounds = []
    for lang, n in sizes.items():
        first = min(0.7, max(train_docs / total, LEAST_DOCS / n)) if n > 10 else 1.0
        second = first + min(0.3, max(calibration_docs / total, LEAST_DOCS / n))
        bounds.append((lang, int(first * spread), int(second * spread)))
    shares = labelled.sparkSession.createDataFrame(bounds, "lang string, first long, second long")
    # A text's own hash decides whether it is drawn, for what, and in which shard.
    return (labelled.withColumn("draw", F.pmod(F.xxhash64("text", "lang"), F.lit(spread)))
            .join(F.broadcast(shares), "lang").where(F.col("draw") < F.col("second"))
            .select("text", "lang", "draw", (F.col("draw") >= F.col("first")).alias("calibrates")).distinct())


def train(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang",
          train_docs: int = 8_000, calibration_docs: int = 4_000, epochs: int = 2,
          alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Learn from the rows for which ``usable`` holds and the label and text are not null."""
    labelled = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    frequency, total = _document_frequencies(labelled)
    sizes = {r["lang"]: max(1, r["n"]) for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    idf = np.log((1 + total) / (1 + frequency)) + 1.0
    if not languages:
        return LanguageModel((), idf, np.zeros((BUCKETS + 1, 0)), 1.0)

    drawn = draw_texts(labelled, sizes, train_docs, calibration_docs)

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["draw", "text"])
        w = _ftrl(shard["text"].tolist(), np.searchsorted(languages, shard["lang"]), idf, len(languages),
                  epochs, alpha, beta, l1, l2)
        return pd.DataFrame({"weights": [w.tobytes()], "docs": [len(shard)]})

    shards = (drawn.where(~F.col("calibrates")).groupBy(F.pmod("draw", F.lit(SHARDS)).alias("shard"))
              .applyInPandas(learn, "weights binary, docs long").collect())
    weights = sum(np.frombuffer(s["weights"]) * s["docs"] for s in shards) / max(1, sum(s["docs"] for s in shards))
    weights = np.reshape(weights, (BUCKETS + 1, len(languages))) if shards else np.zeros((BUCKETS + 1, len(languages)))

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([np.append(_vector(t, idf), 1.0) @ weights for t in batch["text"]])
            right = np.searchsorted(languages, batch["lang"])
            for i, t in enumerate(TEMPERATURES):
                p = _softmax(scores / t)[np.arange(len(right)), right]
                yield pd.DataFrame({"i": [i], "loss": [float(-np.log(np.maximum(p, 1e-12)).sum())]})

    tried = (drawn.where("calibrates").mapInPandas(losses, "i int, loss double")
             .groupBy("i").agg(F.sum("loss").alias("loss")).collect())
    best = min(tried, key=lambda r: (r["loss"], r["i"]))["i"] if tried else int(np.abs(TEMPERATURES - 1).argmin())
    return LanguageModel(languages, idf, weights, float(TEMPERATURES[best]))


def _guess(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    """A struct of language and score for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        names, scores = [], []
        for text in texts:
            if text is None or not m.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            p = _softmax(np.append(_vector(text, m.idf), 1.0) @ m.weights / m.temperature)
            best = int(p.argmax())
            names.append(m.languages[best])
            scores.append(float(p[best]))
        return pd.DataFrame({"lang": names, "score": scores})

    return classify(F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when the model has learned no language.  Equal texts get equal results,
    of equally likely languages the first by name; an empty table gives an empty
    result.  Columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    guess = docs.select(*kept, _guess(docs, model, text_col).alias("__guess"))
    return guess.select(*kept, F.col("__guess.lang").alias("lang_pred"), F.col("__guess.score").alias("score"))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_score: float = 0.3) -> DataFrame:
    """The rows whose text is in a learned language, unless even the likeliest is a mere guess."""
    guess = docs.withColumn("__guess", _guess(docs, model, text_col))
    return guess.where((F.col("__guess.lang") != UNKNOWN) & (F.col("__guess.score") >= min_score)).select(
        *[F.col(f"`{c}`") for c in docs.columns])
