"""Remove passages of two and more lines that repeat across documents.

Texts are cut into chunks of lines by their content.  A rolling hash over two lines moves
through every text.  Where its value occurs only once in the corpus, no passage goes on,
so chunks end there; within the stretches that remain, a chunk ends where the hash is the
smallest for two lines around.  Both depend on the lines alone: a shared passage is cut
alike wherever it begins, and one that is shared as a whole is found as a whole.

Chunks of several lines that repeat are compared byte for byte, and every occurrence but
the first is removed.  Chunks of one text do not overlap, so each removed chunk still
stands whole in the document that holds it first.  Copies of a popular chunk are counted
before the shuffle, and no list of its occurrences is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietwire.session import materialize

#: Up to this many rows or places of a small side are sent to every executor; more are joined by a shuffle.
BROADCAST_CELLS = 1_000_000


def _small(df: DataFrame, cells: Column | None = None) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it is small."""
    size = df.agg(F.sum(F.lit(1) if cells is None else cells + 1)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_CELLS else df


def _lines(text: str) -> Column:
    """The lines of a text, each with the blank lines after it; blank lines at the start come first, as one."""
    return F.split(text, r"\n(?=[^\n]*\S)", -1)


def _rolling(docs: DataFrame) -> DataFrame:
    """``id``, ``print``, ``at`` and ``hash`` for all neighbouring lines of column ``text``."""
    lines = docs.where(F.col("text").isNotNull()).select("id", "print", _lines("text").alias("lines"))
    n = F.size("lines") - 1
    pairs = F.zip_with(F.slice("lines", F.lit(1), n), F.slice("lines", F.lit(2), n), lambda a, b: F.when(
        a.rlike(r"^[^\n]*\S"), F.xxhash64(a, F.substring_index(b, "\n", 1))))
    return lines.select("id", "print", F.posexplode(pairs).alias("at", "hash")).where(F.col("hash").isNotNull())


def _cut(links: str) -> Column:
    """``first, last`` line of each chunk, given the sorted places where a text's hash repeats."""
    def ends_here(x: Column, i: Column) -> Column:
        def beside(step: int) -> Column:
            other = F.get(links, i + step)
            return F.when(other["at"] == x["at"] + step, other["hash"])
        lower = [F.coalesce(x["hash"] < beside(step), F.lit(abs(step) == 2)) for step in (-2, -1, 1, 2)]
        # One line repeated over and over has no smallest hash and is cut at every third place.
        steady = F.coalesce((x["hash"] == beside(-1)) & (x["hash"] == beside(1)) & (x["at"] % 3 == 0), F.lit(False))
        return steady | (lower[0] & lower[1] & lower[2] & lower[3])  # both sides keep at least two lines

    inside = F.filter(links, lambda x, i: ~ends_here(x, i))["at"]
    first = F.array_sort(F.array_except(inside, F.transform(inside, lambda i: i + 1)))
    last = F.array_sort(F.transform(F.array_except(inside, F.transform(inside, lambda i: i - 1)), lambda i: i + 1))
    return F.arrays_zip(first.alias("first"), last.alias("last"))


def _of_row(id_col: str) -> Column:
    return F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__of"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with repeated passages of two and more lines removed from the text.

    The first occurrence stays: the one in the smallest id, and there the earliest.
    ``n_removed``, the number of lines removed, is added to the columns.

    - A line that repeats without a neighbour is never removed, nor are blank lines alone.
    - Blank lines after a removed line go with it.
    - A null text stays null; a text whose every line is removed becomes empty.
    - Rows without an id lose what rows with an id hold, but nothing to each other.
    - Rows that repeat id and text count as one document and keep equal texts.
    - An empty table gives an empty result; a column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    keyed = docs.withColumn("__print", F.xxhash64(text_col))
    texts = keyed.select(F.col(id_col).alias("id"), F.col("__print").alias("print"), F.col(text_col).alias("text"))
    rolling = _rolling(texts)
    repeated = materialize(rolling.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"),
                           "repeated-hashes")
    links = rolling.join(_small(repeated), "hash", "left_semi").groupBy("id", "print").agg(
        F.array_sort(F.collect_set(F.struct("at", "hash"))).alias("links"))
    spans = materialize(links.select(F.col("id").alias("__id"), F.col("print").alias("__of"), _cut("links").alias("__spans")), "chunks")

    # The text of every chunk, without the blank lines after it.
    chunk = F.slice("__lines", F.col("s.first") + 1, F.col("s.last") - F.col("s.first"))
    held = (keyed.join(_small(spans, F.size("__spans")), _of_row(id_col)).withColumn("__lines", _lines(text_col))
            .select(F.col(id_col).alias("id"), F.col("__print").alias("print"), "__lines", F.explode("__spans").alias("s"))
            .select("id", "print", "s", F.concat(F.array_join(chunk, "\n"), F.lit("\n"), F.substring_index(
                F.get("__lines", F.col("s.last")), "\n", 1)).alias("chunk")))
    held = materialize(held.withColumn("name", F.md5("chunk")), "chunk-texts")
    place = F.struct(F.col("id").isNull().alias("late"), "id", "print", "s.first")
    firsts = materialize(held.groupBy("chunk").agg(F.min(place).alias("stays"), F.count(F.lit(1)).alias("n")).where(
        "n > 1 AND NOT stays.late").select(F.md5("chunk").alias("name"), "stays"), "first-chunks")

    dropped = materialize(held.join(_small(firsts), "name").where(place != F.col("stays")).groupBy("id", "print").agg(
        F.flatten(F.collect_set(F.sequence("s.first", "s.last"))).alias("gone")), "dropped-chunks")
    dropped = _small(dropped.select(F.col("id").alias("__id"), F.col("print").alias("__of"), F.col("gone").alias("__gone")),
                     F.size("__gone"))
    cut = (keyed.join(dropped, _of_row(id_col), "left")
           .withColumn("__lines", F.when(F.col("__gone").isNotNull(), _lines(text_col)))
           .withColumn("__kept", F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__gone")))
    left = F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(left)
    return cut.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                      F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__lines") - F.size("__kept")).alias("n_removed"))
