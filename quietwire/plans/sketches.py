"""Cheap approximate reports and a reproducible review sample.

The estimates use Spark's mergeable sketches, which are combined map-side
and never gather a group's rows: HyperLogLog++ (``approx_count_distinct``)
for distinct counts and the Greenwald-Khanna summary (``percentile_approx``)
for quantiles.  Each job states the error its parameters guarantee.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns one job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.functions.time import utc_day, utc_hour
from quietwire.operators.wire import OK
from quietwire.plans.moderation import _records, _rules, decoded_messages, moderate
from quietwire.session import materialize

# Relative standard deviation of the HyperLogLog++ sketches.  At 2% a 10%
# error is a five-sigma event; at 1% so is a 5% error.
RECEIVERS_RSD = 0.02
DAILY_SENDERS_RSD = 0.01
# Rank accuracy of the quantile summary: a rank error of at most 1/10000.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 20260302


def _ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_messages(_records(spark, data_dir)).where(F.col("status") == OK)


def approx_distinct_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null sender: an estimate of the distinct non-null receivers it wrote to."""
    ok = _ok(spark, data_dir).where(F.col("sender").isNotNull())
    return ok.groupBy("sender").agg(F.approx_count_distinct("receiver", RECEIVERS_RSD).alias("receivers"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: message count and the 50th, 90th and 99th percentile of text length."""
    ok = _ok(spark, data_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_hour = ok.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_hour.select("hour", "n", F.col("q")[0].cast("int").alias("p50"),
                           F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def heavy_senders_approx(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders holding at least ``share`` of all ok messages, with their counts.

    Counting per sender is a map-side-combined aggregate with one row per
    sender and task, so the counts are exact at the cost of a sketch; the
    total comes from the per-sender table, not from a second scan.
    """
    per_sender = materialize(_ok(spark, data_dir).groupBy("sender").agg(F.count(F.lit(1)).alias("messages")))
    total = per_sender.agg(F.sum("messages")).first()[0] or 0
    return (per_sender.where(F.col("sender").isNotNull() & (F.col("messages") >= F.lit(share * total)))
            .select("sender", "messages"))


def approx_daily_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: an estimate of the distinct non-null senders of ok messages."""
    ok = _ok(spark, data_dir)
    return ok.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("sender", DAILY_SENDERS_RSD).alias("senders"))


def keep_with_probability(df: DataFrame, fraction: float, seed: int, key: str = "seq") -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the row's key and the seed, so it depends
    neither on the row's content nor on how the data is partitioned.
    """
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(draw < F.lit(int(fraction * buckets)))


def sample_delivered(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible 1% sample of delivered messages for human review.

    Records are drawn before anything else, so the rest is neither shuffled nor parsed.
    """
    drawn = keep_with_probability(_records(spark, data_dir), SAMPLE_FRACTION, seed)
    return moderate(drawn, _rules(spark, data_dir))
