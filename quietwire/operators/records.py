"""Record-level jobs on the raw message log: copies, retries and late arrivals.

Rows that share a ``seq`` are copies of one log record (an export wrote them
twice).  Producer retries are different: separate records, each with its own
``seq``, carrying the same key, value and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietwire.operators.ordered import bucket_width, running_max_before


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per log position.

    Rows that share a ``seq`` are equal in every column, so a hash
    ``distinct`` over the row is the same as keeping one row per ``seq``,
    and unlike ``dropDuplicates`` on binary columns it needs no sort.  Copies
    are combined map-side before the shuffle, so even a record copied many
    times costs one row of network traffic per task.
    """
    return records.distinct()


def producer_retries(records: DataFrame) -> DataFrame:
    """Groups of two or more distinct records with equal key, value and ts.

    Output: ``first_seq, copies, key, ts``.  Nulls compare equal.  A hot
    group (say one promotional message retried endlessly) is combined
    map-side, so no task receives the group's rows one by one.
    """
    per_seq = distinct_records(records.select("seq", "key", "value", "ts"))
    groups = (per_seq
              .withColumn("__h", F.xxhash64("key", "value", "ts"))
              .groupBy("__h", "key", "value", "ts")
              .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2).select("first_seq", "copies", "key", "ts")


def late_records(records: DataFrame, lag_seconds: float = 600.0, width: int | None = None) -> DataFrame:
    """Records whose ts trails the log's running maximum ts by more than ``lag_seconds``.

    ``watermark_ts`` is the largest ts among records with a smaller seq.
    """
    per_seq = distinct_records(records.select("seq", "ts"))
    if width is None:
        width = bucket_width(records.select("seq"))
    marked = running_max_before(per_seq, "ts", width, out="watermark_ts")
    lag = (F.unix_micros("watermark_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (marked.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > F.lit(lag_seconds))
            .select("seq", "ts", "watermark_ts", "lag_seconds"))
