"""Rule changelogs reduced to tables: snapshots, time travel, history, intervals.

A changelog row ``(seq, ts, key, value)`` upserts ``key`` to ``value``; a
null value deletes the key; rows with a null key are ignored; rows that
repeat a ``seq`` are copies.  The latest update by ``seq`` wins; ``ts``
plays no part.  Both rule tables of the service (blocked users and forbidden
terms) are changelogs of this shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietwire.operators.ordered import asof_latest
from quietwire.session import materialize


def latest_by_key(log: DataFrame, bound: int | None = None, keep_deletes: bool = False) -> DataFrame:
    """The table a changelog describes: ``key, value, seq`` of each live key.

    Only updates with ``seq <= bound`` count when ``bound`` is given (time
    travel).  ``keep_deletes=True`` keeps keys whose latest update is a
    delete, with a null value, as tombstones for incremental merges.

    Copies of a row share every column, so they need no removal here; the
    aggregate combines partial results map-side, which keeps a hot key from
    overloading one task.
    """
    rows = log.where(F.col("key").isNotNull())
    if bound is not None:
        rows = rows.where(F.col("seq") <= F.lit(bound))
    latest = (rows.groupBy("key")
              .agg(F.max_by(F.struct("value", "seq"), "seq").alias("__w"))
              .select("key", F.col("__w.value").alias("value"), F.col("__w.seq").alias("seq")))
    if not keep_deletes:
        latest = latest.where(F.col("value").isNotNull())
    return latest


def seqs_at(log: DataFrame, ranks: list[int]) -> list[int]:
    """The distinct ``seq`` values at the given 0-based positions in ascending order.

    Positions are counted per range partition; only the partitions that hold a wanted
    position are then numbered.
    """
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(log.select("seq").distinct().repartitionByRange(parts, "seq").withColumn("part", F.spark_partition_id()))
    wanted, before = [], 0
    for row in ranged.groupBy("part").count().orderBy("part").collect():  # one row per partition
        wanted += [(row["part"], r - before + 1) for r in set(ranks) if before <= r < before + row["count"]]
        before += row["count"]
    order = F.row_number().over(Window.partitionBy("part").orderBy("seq"))
    inside = ranged.where(F.col("part").isin([p for p, _ in wanted])).withColumn("at", order)
    chosen = inside.where(F.struct("part", "at").isin([F.struct(F.lit(p), F.lit(i)) for p, i in wanted])) if wanted else inside
    found = sorted(r["seq"] for r in chosen.select("seq").collect())
    by_rank = dict(zip(sorted(r for r in set(ranks) if 0 <= r < before), found, strict=True))
    return [by_rank[r] for r in ranks if r in by_rank]


def median_seq(log: DataFrame) -> int | None:
    """The distinct ``seq`` at 0-based position floor(n/2) in ascending order."""
    n = log.select("seq").distinct().count()
    return seqs_at(log, [n // 2])[0] if n else None


def key_updates(log: DataFrame) -> DataFrame:
    """One row per distinct ``(key, seq)`` of a changelog, null keys dropped.

    Copies share every column, so a hash ``distinct`` removes them.
    """
    return log.where(F.col("key").isNotNull()).select("key", "seq", "value").distinct()


def with_prior_state(updates: DataFrame, state: Column, width: int) -> DataFrame:
    """Add ``state`` and ``prior_state`` (the state after the previous update).

    ``updates`` is one row per ``(key, seq)``; the first update of a key sees
    a prior state of false.
    """
    s = updates.withColumn("state", state)
    looked = asof_latest(s, s.select("key", "seq", "state"), by=["key"], width=width,
                         carry=["state"], out="__prev")
    return looked.withColumn("prior_state", F.coalesce(F.col("__prev.state"), F.lit(False))).drop("__prev")


def state_intervals(updates: DataFrame, state: Column, width: int,
                    with_reason: bool = False) -> DataFrame:
    """Stretches of log positions during which a key's state was on.

    An update that turns the state on while it is off opens an interval; an
    update that turns it off while it is on closes it.  Output:
    ``key, start_seq, end_seq`` (null while still open) and, when asked,
    ``start_reason`` (the opening value).
    """
    flagged = with_prior_state(updates, state, width)
    changes = flagged.where(F.col("state") != F.col("prior_state"))
    opens = changes.where(F.col("state"))
    closes = changes.where(~F.col("state")).select("key", "seq")
    ends = asof_latest(opens, closes, by=["key"], width=width, out="__close", descending=True)
    cols = ["key", F.col("seq").alias("start_seq"), F.col("__close.seq").alias("end_seq")]
    if with_reason:
        cols.append(F.col("value").alias("start_reason"))
    return ends.select(*cols)
