"""Order-dependent operators over the shared log clock ``seq``, without hot tasks.

Two questions come up again and again in moderation history jobs:

- *as of*: for each probe row (a key and a ``seq``), what was the latest
  update of that key strictly before it?  (Which block or term flag was in
  force when a message arrived; what state a rule had before an update.)
- *running maximum*: what is the largest value among all rows before this
  one in log order?  (How far the log clock had advanced when a late record
  arrived.)

A plain window ``partitionBy(key).orderBy(seq)`` answers both, but sends
every row of a key to one task, and one hot key can hold a third of a log.
Here the log clock is cut into fixed-width ``seq`` buckets.  Each
``(key, bucket)`` group is handled by a window of its own, and the state
carried into a bucket from earlier buckets is computed on a much smaller
table that has one row per ``(key, bucket)``.  A hot key is thereby split
over as many tasks as it spans buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietwire.session import materialize

# Rows per bucket the width aims for: enough to amortise a window per bucket,
# small enough that one bucket of one hot key fits a task comfortably.
DEFAULT_ROWS_PER_BUCKET = 2_000_000


def bucket_width(seqs: DataFrame, seq_col: str = "seq",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """A ``seq`` bucket width giving about ``rows_per_bucket`` rows per bucket.

    Reads only the ``seq`` column (one small aggregate).
    """
    row = seqs.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"),
                   F.count(seq_col).alias("n")).first()
    if row is None or row["n"] == 0:
        return 1
    buckets = max(1, -(-row["n"] // rows_per_bucket))
    return max(1, -(-(row["hi"] - row["lo"] + 1) // buckets))


def _bucket(seq: Column, width: int) -> Column:
    return F.floor(seq / F.lit(width)).cast("long")


def asof_latest(probes: DataFrame, updates: DataFrame, by: list[str], width: int,
                probe_seq: str = "seq", update_seq: str = "seq",
                carry: list[str] | None = None, out: str = "prior",
                descending: bool = False, probes_stored: bool = False) -> DataFrame:
    """Attach to each probe the latest update of its key with a smaller seq.

    ``updates`` has the ``by`` columns, ``update_seq`` and the ``carry``
    columns; the result is ``probes`` plus a struct column ``out`` holding
    ``seq`` and the carried columns of the matching update (null if none).
    With ``descending=True`` the lookup runs the other way: the earliest
    update with a larger seq.

    Plan: probes and updates are unioned and windowed per ``(key, bucket)``;
    the state entering each bucket comes from a per-``(key, bucket)``
    summary of the updates, which is small, and is joined back on
    ``(key, bucket)``.  The probe side is read twice (for the window and for
    the list of buckets it occupies), so unless ``probes_stored`` says it is
    already a stored table it is checkpointed once first, rather than
    computed twice.
    """
    carry = carry or []
    sign = -1 if descending else 1
    order_seq = F.lit(sign) * F.col("__s")

    up = updates.select(*[F.col(c) for c in by],
                        F.col(update_seq).alias("__s"),
                        F.struct(F.col(update_seq).alias("seq"), *[F.col(c) for c in carry]).alias("__u"))
    up = up.withColumn("__b", _bucket(order_seq, width))
    if not probes_stored:
        probes = materialize(probes)
    pr = probes.withColumn("__s", F.col(probe_seq)).withColumn("__b", _bucket(F.lit(sign) * F.col(probe_seq), width))

    # Probes and updates meet in one exchange on (key, bucket), which the
    # window reads; the list of buckets the probes need reads the probes again.
    tagged_probes = pr.withColumn("__kind", F.lit(0)).withColumn("__u", F.lit(None).cast(up.schema["__u"].dataType))
    tagged_updates = up.withColumn("__kind", F.lit(1))
    probe_cols = [c for c in pr.columns if c not in ("__b", "__s")]
    for c in probe_cols:
        if c not in tagged_updates.columns:
            tagged_updates = tagged_updates.withColumn(c, F.lit(None).cast(pr.schema[c].dataType))
    both = tagged_probes.unionByName(tagged_updates.select(*tagged_probes.columns)).repartition(*by, "__b")

    # State entering each bucket: the last update of the key in an earlier bucket,
    # computed on a table with one row per (key, bucket).
    per_bucket = up.groupBy(*by, "__b").agg(F.max_by("__u", order_seq).alias("__last"))
    wanted = (both.where(F.col("__kind") == 0).select(*by, "__b").distinct()
              .withColumn("__last", F.lit(None).cast(per_bucket.schema["__last"].dataType)))
    marked = (wanted.withColumn("__kind", F.lit(0))
              .unionByName(per_bucket.withColumn("__kind", F.lit(1))))
    w_key = (Window.partitionBy(*by).orderBy("__b", "__kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (marked.withColumn("__in", F.last("__last", ignorenulls=True).over(w_key))
               .where(F.col("__kind") == 0).select(*by, "__b", "__in"))

    # Within a bucket: the last update before each probe, probes sorting first
    # on ties so that an update with the same seq does not count.
    w_bucket = (Window.partitionBy(*by, "__b").orderBy(order_seq, "__kind")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = (both.withColumn("__near", F.last("__u", ignorenulls=True).over(w_bucket))
             .where(F.col("__kind") == 0))
    joined = inner.join(carried, on=[*by, "__b"], how="left")
    return (joined.withColumn(out, F.coalesce("__near", "__in"))
            .select(*probe_cols, out))


#: Updates of one key beyond which its history is not packed into one value.
MAX_PACKED = 1_000_000


def packed_switches(updates: DataFrame, on: Column) -> DataFrame | None:
    """``key, switches``: the seqs at which each key's state turned on, off, on and so forth.

    ``updates`` has one row per ``(key, seq)``.  Keys that never were on are left out.
    Returns None if a key has too many updates to be packed into one row; callers then
    use :func:`asof_latest`.
    """
    busiest = updates.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    if busiest > MAX_PACKED:
        return None
    states = updates.select("key", F.struct("seq", F.coalesce(on, F.lit(False)).alias("on")).alias("u")).groupBy("key").agg(
        F.array_sort(F.collect_list("u")).alias("u"))
    before = F.concat(F.array(F.lit(False)), F.col("u.on"))
    turned = F.filter("u", lambda u, i: u["on"] != F.get(before, i))
    return states.select("key", turned["seq"].alias("switches")).where(F.size("switches") > 0)


def is_on(switches: Column, seq: Column) -> Column:
    """Whether the state of :func:`packed_switches` was on just before ``seq``, by bisection."""
    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["lo"] + span["hi"]) / 2).cast("int")
        earlier = F.get(switches, middle) < seq
        more = span["lo"] < span["hi"]
        return F.struct(F.when(more & earlier, middle + 1).otherwise(span["lo"]).alias("lo"),
                        F.when(more & ~earlier, middle).otherwise(span["hi"]).alias("hi"))

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(switches), F.lit(1)))).cast("int"))
    whole = F.struct(F.lit(0).alias("lo"), F.size(switches).alias("hi"))
    return F.coalesce(F.aggregate(steps, whole, halve)["lo"] % 2 == 1, F.lit(False))


def running_max_before(df: DataFrame, value: str, width: int, seq_col: str = "seq",
                       out: str = "prior_max") -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows with a smaller seq.

    A two-level scan: per-bucket maxima give the running maximum entering
    each bucket (a table with one row per bucket), and a window inside each
    bucket finishes the job, so no task holds more than one bucket.  The
    input is read twice, so it is checkpointed once first.
    """
    b = materialize(df).withColumn("__b", _bucket(F.col(seq_col), width))
    per_bucket = b.groupBy("__b").agg(F.max(value).alias("__bmax"))
    w_all = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket (rows / DEFAULT_ROWS_PER_BUCKET of them): a deliberately
    # small single-partition window, and a broadcast of a size bounded by it.
    entering = per_bucket.select("__b", F.max("__bmax").over(w_all).alias("__in"))
    w_in = Window.partitionBy("__b").orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("__near", F.max(value).over(w_in))
    joined = inner.join(F.broadcast(entering), on="__b", how="left")
    return joined.withColumn(out, F.greatest("__near", "__in")).drop("__b", "__near", "__in")
