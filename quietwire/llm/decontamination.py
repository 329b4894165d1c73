"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are read in two ways.  In both, numbers and the units after them become typed
placeholders.  In the typed reading capitalised words become placeholders as well, as
each may be a name, also at the start of a sentence; in the plain reading all words are
lower-case, so that a copy is found however it is capitalised.  Windows of consecutive
words are hashed and joined with the windows of the benchmark, which also hold the
variants with one word capitalised otherwise.  A document that holds most windows of an
item, each in any reading, is a candidate.

A window must keep ``LITERALS`` words in a reading to count there: a title in capitals or
a row of numbers would otherwise match any other.  Windows of numbers only are compared
as they are.

For candidates the placeholders are filled in again.  In a copied question each value
of the item turns into one value of the document, wherever it occurs; where one value
turns into several, the windows matched by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize

WINDOW = 5
LITERALS = 2
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "g", "kg", "mg", "lb", "lbs", "oz", "l", "ml", "s", "min", "h", "hours",
         "minutes", "seconds", "days", "weeks", "years", "meters", "metres", "miles", "feet", "inches", "dollars", "euros",
         "cents", "eur", "usd", "percent", "degrees", "kmh", "mph", "watts", "volts", "liters", "litres", "grams")
#: Up to this many benchmark windows or candidates are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: What stands for a placeholder among the hashes of words.
NUMBER, NAME, UNIT = 1, 2, 3


def _small(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; capitalised ones begin with a mark, digit groups are joined."""
    named = F.regexp_replace(text, r"(?=\p{Lu}\p{M}*\p{Ll})(?<![\p{L}\p{M}\p{N}])", "\x02")
    joined = F.regexp_replace(named, r"(?<=[0-9])[.,](?=[0-9])", "")
    clean = F.regexp_replace(F.lower(joined), r"[^\p{L}\p{M}\p{N}\x02]+", " ")
    return F.filter(F.split(clean, " "), lambda w: w != "")


def _with_units(words: Column) -> Column:
    before = F.concat(F.array(F.lit(0).cast("long")), F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))
    units = F.array(*[F.xxhash64(F.lit(u)) for u in UNITS])
    return F.zip_with(words, before, lambda w, b: F.when((b == NUMBER) & F.array_contains(units, w), F.lit(UNIT).cast("long"))
                      .otherwise(w))


def readings(table: DataFrame, text_col: str) -> DataFrame:
    """Add ``words``, their hashes ``exact``, and those of both readings, ``plain`` and ``typed``: arrays of equal length."""
    marked = table.where(F.col(text_col).isNotNull()).withColumn("marked", _words(F.col(text_col)))
    plain = marked.withColumn("words", F.transform("marked", lambda w: F.ltrim(w, F.lit("\x02")))).withColumn(
        "plain", F.transform("words", lambda w: F.when(w.between("0", "9\uffff"), F.lit(NUMBER).cast("long")).otherwise(F.xxhash64(w))))
    return (plain.withColumn("plain", _with_units(F.col("plain")))
            .withColumn("typed", F.zip_with("marked", "plain", lambda w, h: F.when(
                w.startswith("\x02") & (h != UNIT), F.lit(NAME).cast("long")).otherwise(h)))
            .withColumn("exact", F.transform("words", lambda w: F.xxhash64(w))).drop("marked"))


def _windows(size: int, *parts: tuple[str, int], of: Callable[[Column], Column] = F.xxhash64) -> Column:
    """Hashes (or another function) of all windows of ``size`` words; none for shorter texts.

    ``parts`` are columns and how many words of a window come from each, in order.
    """
    count = F.size(parts[0][0]) - size + 1

    def window(i: Column) -> Column:
        at, pieces = 0, []
        for name, length in parts:
            pieces.append(F.slice(name, i + at, F.lit(length)))
            at += length
        return of(pieces[0] if len(pieces) == 1 else F.concat(*pieces))

    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), window))


def _telling(window: Column) -> Column:
    """Whether a window keeps enough words."""
    return F.size(F.filter(window, lambda w: ~w.isin(NUMBER, NAME, UNIT))) >= LITERALS


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Per item and window its place, ``key`` (the exact hash), values, and ``hash`` in each reading and variant.

    ``bare`` marks windows that keep too few words in any reading and only have their exact hash.
    """
    other = items.withColumn("other", F.zip_with("typed", "plain", lambda t, p: F.when(t == NAME, p).when(
        t.isin(NUMBER, UNIT), t).otherwise(F.lit(NAME).cast("long"))))
    variants = [[("typed", size)], [("plain", size)]]
    variants += [[x for x in (("typed", k), ("other", 1), ("typed", size - k - 1)) if x[1]] for k in range(size)]
    values = F.zip_with("typed", "words", lambda t, w: F.when(t.isin(NUMBER, NAME, UNIT), w))
    placed = other.select("item", values.alias("values"), F.posexplode(F.arrays_zip(
        _windows(size, ("exact", size)).alias("key"), _windows(size, ("plain", size), of=_telling).alias("telling"),
        *[_windows(size, *v, of=lambda w: F.when(_telling(w), F.xxhash64(w))).alias(f"v{i}")
          for i, v in enumerate(variants)])).alias("at", "w"))
    bare = ~F.col("w.telling")
    hashes = F.array_compact(F.array_distinct(F.array(F.when(bare, F.col("w.key")), *[F.col(f"w.v{i}") for i in range(len(variants))])))
    return placed.select("item", "at", F.col("w.key").alias("key"), bare.alias("bare"), F.slice(
        "values", F.col("at") + 1, F.lit(size)).alias("values"), F.explode(hashes).alias("hash"))


def _contained(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id_col: str,
               item_text_col: str, min_share: float, window: int) -> DataFrame:
    """Per document (``doc`` and a hash of its text) and item found: ``share`` and ``reworded``."""
    items = readings(benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")), "text")
    ours = materialize(_item_windows(items, window), "benchmark-windows")
    windows = materialize(ours.select("item", "key", "hash").distinct(), "benchmark-hashes")
    sizes = windows.groupBy("item").agg(F.count_distinct("key").alias("size"))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    kinds = ["typed", "plain"] + (["exact"] if ours.where("bare").limit(1).count() else [])
    every = _windows(window, (kinds[0], window))
    for kind in kinds[1:]:
        every = F.array_union(every, _windows(window, (kind, window)))
    hits = (readings(texts, "text").select("id", "print", F.explode(every).alias("hash"))
            .join(_small(windows), "hash").select("id", "print", "item", "key").distinct()
            .groupBy("id", "print", "item").agg(F.count(F.lit(1)).alias("found")))
    candidates = materialize(hits.join(sizes, "item").withColumn("share", F.col("found") / F.col("size"))
                             .where(F.col("share") >= min_share).select("id", "print", "item", "share"), "benchmark-candidates")

    # Fill the placeholders of candidates in again and compare them along each alignment.
    chosen = _small(materialize(candidates.select(F.col("id").alias("of"), F.col("print").alias("of_print")).distinct(),
                                "benchmark-documents"))
    again = readings(texts.join(chosen, F.col("id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")),
                                "left_semi"), "text")
    slots = again.select("id", "print", "words", F.posexplode(F.arrays_zip(
        *[_windows(window, (kind, window)).alias(kind) for kind in kinds])).alias("at", "hashes"))
    slots = slots.select("id", "print", "at", F.slice("words", F.col("at") + 1, F.lit(window)).alias("values"),
                         F.explode(F.array_distinct(F.array(*[f"hashes.{kind}" for kind in kinds]))).alias("hash"))
    ours = ours.select("item", "hash", F.col("at").alias("item_at"), F.col("values").alias("item_values"))
    pairs = (slots.join(ours, "hash")
             .select("id", "print", "item", (F.col("at") - F.col("item_at")).alias("shift"),
                     F.explode(F.arrays_zip("item_values", "values")).alias("v"))
             .where(F.col("v.item_values").isNotNull())
             .groupBy("id", "print", "item", "shift", F.col("v.item_values").alias("ours"))
             .agg(F.count_distinct("v.values").alias("n"), F.max(F.col("v.values") != F.col("v.item_values")).alias("other")))
    # A value that some alignment keeps is not replaced: similar sentences of an item also match each other.
    values = pairs.groupBy("id", "print", "item", "ours").agg(
        F.sum((F.col("n") == 1).cast("int")).alias("single"), F.count(F.lit(1)).alias("all"), F.min("other").alias("other"))
    checked = values.groupBy("id", "print", "item").agg(
        (F.sum("single") / F.sum("all")).alias("consistent"), F.count_if("other").alias("reworded"))
    both = candidates.withColumnRenamed("id", "doc").join(
        checked, F.col("doc").eqNullSafe(checked["id"]) & (candidates["print"] == checked["print"])
        & (candidates["item"] == checked["item"]), "left")
    return both.where(F.coalesce("consistent", F.lit(1.0)) >= min_share).select(
        "doc", candidates["print"], candidates["item"], "share", F.coalesce("reworded", F.lit(0)).alias("reworded"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       min_share: float = 0.8, window: int = WINDOW) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns the document id, the item id, ``share`` (of the item's distinct windows
    found in the document, at least ``min_share``) and ``reworded``, the number of the
    item's values that the document replaces by others.

    - Null or empty texts, and items shorter than a window, match nothing.
    - Rows without an id are searched too, and reported with a null id.
    - Repeated documents or items give one pair.
    - An empty table on either side gives an empty result; other columns are not read.
    """
    found = _contained(docs, benchmark, id_col, text_col, item_id_col, item_text_col, min_share, window)
    return found.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_id_col)).agg(
        F.max("share").alias("share"), F.max("reworded").alias("reworded"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        min_share: float = 0.8, window: int = WINDOW) -> DataFrame:
    """The documents that contain no benchmark item."""
    found = _contained(docs, benchmark, id_col, text_col, item_id_col, item_text_col, min_share, window)
    drop = _small(materialize(found.select(F.col("doc").alias("__id"), F.col("print").alias("__of")).distinct(),
                              "contaminated-documents"))
    keyed = docs.withColumn("__print", F.xxhash64(text_col))
    return keyed.join(drop, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__of")),
                      "left_anti").drop("__print")
