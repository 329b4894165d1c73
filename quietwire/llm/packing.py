"""Pack documents into fixed-length training sequences with little padding.

Packing decides over lengths, not documents.  The histogram of piece lengths has
at most one entry per token count, whatever the corpus size, so the plan is made
from it alone:

1. *Patterns* of two or three pieces that fill a sequence exactly are enumerated
   from the lengths that occur.
2. Non-negative least squares fits how often each pattern repeats so that the
   patterns together reproduce the histogram.  The fit is rounded and never uses
   more pieces than there are.
3. The pieces left over go best-fit into sequences, again counted by length.

The plan is a list of runs: "pieces number a to b of length L go to sequences
s, s+1, ... at offset o".  Spark numbers the pieces of each length across the
partitions and every task looks its pieces up in the runs.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quietwire.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: A stop after a letter at the end of a word; it starts with the rare character, which is quick to search for.
_STOP = re.compile(rb"[.,](?<=[A-Za-z].)(?=[ \t-\r]|$)")
#: Words whose ids a Python worker remembers before it forgets those that did not come again (about 30 MB).
CACHED_WORDS = 200_000


class WordEncoder:
    """Token ids of texts for tokenizers that never join characters across white space.

    The ids of a text are then those of its words in turn, so a word is encoded once
    and remembered.  Most distinct words are rare; those that do not come again are
    forgotten from time to time, so an idle worker holds little memory.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()  # known words that came again
        # The same vocabulary without the rules for raw text, for words that those rules leave alone.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        suffix = self.tokenizer.model.end_of_word_suffix
        vocab = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocab.values()) + 1, dtype=bool)  # ids that end a word
        if suffix and self._left_alone("abcdefghijklmnopqrstuvwxyz"):
            self.closes[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def _left_alone(self, word: str) -> bool:
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] == [word]

    def _learn(self, new: list[bytes]) -> None:
        """Encode new words; those of letters only (one group of tokens each) many at a time."""
        ascii_words, other_words, rest = [], [], []
        for w in new:
            if w.isalpha() and w.islower():
                ascii_words.append(w)
            elif w.decode("utf-8").isalpha():
                other_words.append(w)
            else:
                rest.append(w)
        for tokenizer, words in ((self.plain, ascii_words), (self.tokenizer, other_words)):
            for lo in range(0, len(words), 1000):
                some = words[lo:lo + 1000]
                joined = b" ".join(some).decode("utf-8")
                ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
                ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
                if len(ends) != len(some):
                    rest += some
                    continue
                raw = ids.tobytes()
                self.known.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in rest], add_special_tokens=False)
        self.known.update((w, np.array(f.ids, dtype="<u4").tobytes()) for w, f in zip(rest, found, strict=True))

    def forget_rare(self) -> None:
        """Keep only the words that came again since the last time, if they are few enough."""
        kept = self.again if len(self.again) <= CACHED_WORDS // 2 else ()
        self.known = {w: self.known[w] for w in kept}
        self.again = set()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        words = []
        for text in texts:
            raw = (text or "").encode("utf-8")
            if b"\xcc" not in raw and b"\xcd" not in raw:  # a combining accent could join only the small letter
                raw = raw.translate(LOWER)
            words.append(_STOP.sub(rb" \g<0>", raw).split())
        if len(self.known) > CACHED_WORDS:
            self.forget_rare()
        distinct = set().union(*words)
        new = distinct - self.known.keys()
        self.again |= distinct - new
        self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``max_tokens``.

    Columns: id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``, and for
    numbering the pieces of a length, ``part`` (the task) and ``nth`` within it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * max_tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        used = np.zeros(max_tokens + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for lo in range(0, len(batch), 256):
                some = batch.iloc[lo:lo + 256]
                for name, ids in zip(some["id"], encoder.encode(some["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        length = len(ids[at:at + width]) // 4
                        rows.append((name, piece, at // 4, length, zlib.crc32(ids[at:at + width]), part, used[length]))
                        used[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    ).withColumnRenamed("id", id_col)


def length_patterns(counts: np.ndarray, partners: int = 12) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence exactly; ``counts[n]`` pieces have length n."""
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < size)]
    if not len(present):
        return np.empty((0, 3), dtype=np.int64)
    pairs = np.stack([present, size - present, np.zeros_like(present)], axis=1)
    # For each longest piece, second pieces spread evenly over what fits.
    step = np.arange(1, partners + 1) / partners
    long = np.repeat(present, partners)
    second = present[np.searchsorted(present, (size - long) * np.tile(step, len(present)) * 0.999, side="right") - 1]
    triples = np.stack([long, second, size - long - second], axis=1)
    rows = np.sort(np.concatenate([pairs, triples]), axis=1)[:, ::-1]
    rows = rows[(rows[:, 2] >= 0) & (rows[:, 1] > 0)]
    rows = rows[(counts[rows[:, 0]] > 0) & (counts[rows[:, 1]] > 0) & ((rows[:, 2] == 0) | (counts[rows[:, 2]] > 0))]
    return np.unique(rows, axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats per pattern whose lengths add up to the histogram.

    Accelerated projected gradient; a pattern touches three lengths at most, so a
    round costs a few array look-ups.
    """
    target = counts.astype(float)
    target[0] = 0.0
    real = patterns > 0
    uses = np.bincount(patterns[real], minlength=len(counts))
    rate = 1.0 / max(1.0, 9.0 * uses.max(initial=1) / 3)  # a bound of the largest eigenvalue
    x = y = np.zeros(len(patterns))
    for t in range(rounds):
        made = np.bincount(patterns.ravel(), weights=np.repeat(y, 3), minlength=len(counts))
        short = target - made
        short[0] = 0.0
        new = np.maximum(0.0, y + rate * short[patterns].sum(axis=1))
        y = new + t / (t + 3) * (new - x)
        x = new
    return x


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Place ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Returns the runs, one row each of (length, first piece number, pieces, first
    sequence, offset), sorted by length and piece number, and the number of sequences.
    """
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    groups: list[tuple[int, tuple]] = []  # (repeats, ((length, copies), ...)) of sequences filled alike
    patterns = length_patterns(counts)
    for pattern, fitted in zip(patterns.tolist(), np.rint(fit_repeats(patterns, counts)).tolist(), strict=True):
        content = [(n, pattern.count(n)) for n in dict.fromkeys(pattern) if n]
        repeats = min([int(fitted), *(left[n] // k for n, k in content)])
        if repeats > 0:
            groups.append((repeats, tuple(content)))
            for n, k in content:
                left[n] -= repeats * k

    # Best fit, longest first: open sequences are kept by their free space.
    room: dict[int, list[tuple[int, tuple]]] = {}
    free = np.zeros(size + 1, dtype=bool)
    for n in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[n])
        while todo:
            fits = int(np.argmax(free[n:])) + n
            if free[fits]:
                repeats, content = room[fits].pop()
                free[fits] = bool(room[fits])
            else:
                fits, repeats, content = size, todo, ()
            copies = min(fits // n, todo)
            filled = min(repeats, todo // copies)
            if repeats > filled and fits < size:
                room[fits].append((repeats - filled, content))
                free[fits] = True
            todo -= filled * copies
            rest = fits - copies * n
            if rest:
                room.setdefault(rest, []).append((filled, (*content, (n, copies))))
                free[rest] = True
            else:
                groups.append((filled, (*content, (n, copies))))
    groups += [g for gs in room.values() for g in gs]

    runs, used, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for repeats, content in groups:
        offset = 0
        for n, copies in content:
            for _ in range(copies):
                runs.append((n, used[n], repeats, sequence, offset))
                used[n] += repeats
                offset += n
        sequence += repeats
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))], sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and place them in as few sequences as possible.

    Returns one row per piece: id, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut.  The pieces of a sequence follow each other
    without gaps from offset 0.

    A null or empty text is a document of the end id alone.  Repeated rows and
    rows without an id are packed like any others; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, id_col, text_col, max_tokens, end_id), "token-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    by_part = by_part.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    counts = np.zeros(max_tokens + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    runs, _ = plan_sequences(counts)
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = plan.value
        starts = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            number = (batch["before"].fillna(0).astype("int64") + batch["nth"]).to_numpy()
            run = table[np.searchsorted(starts, batch["length"].to_numpy() << 48 | number, side="right") - 1]
            batch["sequence_id"] = run[:, 3] + number - run[:, 1]
            batch["offset"] = run[:, 4]
            yield batch.drop(columns=["part", "nth", "before"])

    kind = docs.schema[id_col].dataType.simpleString()
    numbered = pieces.withColumnRenamed(id_col, "id").join(by_part.drop("n"), ["length", "part"])
    return numbered.select("id", "piece", "start", "length", "ids_crc32", "part", "nth", "before").mapInPandas(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)
